"""Column expressions for DNA text, log lines, alert JSON and time."""
