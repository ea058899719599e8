"""Readers and writers for input tables, FASTA and CSV files, the data lake and SQL databases."""
