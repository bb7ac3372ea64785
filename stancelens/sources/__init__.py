"""Readers and writers for input tables, raw input files, stored tables and exports."""
