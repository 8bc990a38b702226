"""Jobs that compute features from raw data."""
