"""Planning jobs that find open slots, match workers to them and forecast attendance."""
