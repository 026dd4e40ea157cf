"""Readers and writers for input tables, downloaded files, saved results and CSV import/export."""
