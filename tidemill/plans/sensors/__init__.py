"""Jobs that process climate and system load readings from sensor boards."""
