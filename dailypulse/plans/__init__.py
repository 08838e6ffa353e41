"""Report jobs and the runnable query catalog."""
