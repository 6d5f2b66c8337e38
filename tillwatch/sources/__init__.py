"""Readers and writers for the tables, directories, topics and model files that the jobs use."""
