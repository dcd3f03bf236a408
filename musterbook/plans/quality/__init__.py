"""Data quality jobs that identify source data issues affecting the report."""
