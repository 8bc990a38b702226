"""Jobs that report on the health of feature stores and training sets."""
