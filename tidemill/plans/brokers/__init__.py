"""Jobs that deduplicate, route, archive and monitor topics, queues and other input streams."""
