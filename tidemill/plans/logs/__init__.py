"""Jobs that process application log files."""
