"""Jobs that read, validate, merge and compare published snapshots."""
