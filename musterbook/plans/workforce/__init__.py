"""Workforce analytics jobs: labor sourcing, working time and movement between facilities."""
