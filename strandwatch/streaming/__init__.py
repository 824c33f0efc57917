"""Structured Streaming jobs. Each resumes from its checkpoint folder without losing or duplicating results."""
