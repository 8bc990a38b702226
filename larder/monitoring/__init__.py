"""Reports on the health of a feature store, its training sets and its serving traffic."""
