"""Jobs that measure rostering and attendance shortfalls against staffing requests."""
