"""Jobs that validate tables and monitor feature distributions."""
