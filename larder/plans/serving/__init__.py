"""Jobs that serve lookup requests in bulk."""
