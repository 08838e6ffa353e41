"""Where published reports and laid-out event tables are written."""
