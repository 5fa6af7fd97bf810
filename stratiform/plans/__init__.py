"""Jobs: compositions of sources, operators and sinks that a data team schedules."""
