"""Queries over the FASTA and codon tables in a data directory."""
