"""Jobs that process JSON status events from elevators."""
