"""Jobs that train, evaluate and apply the fraud and recommendation models."""
