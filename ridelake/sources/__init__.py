"""Sources and sinks: the event topic, the landing zone and the bronze table."""
