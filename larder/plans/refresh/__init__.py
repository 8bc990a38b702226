"""Jobs that keep the offline and online stores up to date."""
