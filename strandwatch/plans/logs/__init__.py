"""Queries over the topic captures and log files in a data directory."""
