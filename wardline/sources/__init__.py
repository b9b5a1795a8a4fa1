"""Readers for the input tables and landing files, table contracts, and the stored-table store."""
