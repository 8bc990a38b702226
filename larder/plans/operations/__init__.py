"""Jobs that modify a live store: rollouts, releases, repairs and multi-writer runs."""
