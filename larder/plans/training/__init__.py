"""Jobs that build spines and training sets."""
