"""Jobs that orchestrate multiple loads: layer loads, the hourly run, refreshes and recovery drills."""
