"""Transformations of topic records, log lines and alerts."""
