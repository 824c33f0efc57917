"""Transformations of FASTA lines and codon tables."""
