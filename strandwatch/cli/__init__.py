"""Command-line interface: sequence commands, log commands and the entry point."""
