"""Generic DataFrame transformations, independent of the shop's tables."""
