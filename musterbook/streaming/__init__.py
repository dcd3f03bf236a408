"""Structured Streaming jobs that incrementally update tables as bookings, timecards and snapshots arrive.

None of them uses a watermark: a timecard may arrive weeks late and must still be counted.
"""
