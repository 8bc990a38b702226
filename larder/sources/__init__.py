"""Readers and writers for input files, stored tables and relational databases."""
