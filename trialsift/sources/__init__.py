"""Readers and writers: input tables, CSV exports, stored results and intermediate tables."""
