"""Jobs for the coverage report, its variants and its intermediate tables."""
