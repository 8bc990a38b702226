"""Jobs that compute serving metrics from the feature servers' access log."""
