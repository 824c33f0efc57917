"""Batch jobs that connect operators to their output files, tables and topics."""
