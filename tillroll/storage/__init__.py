"""Shared storage utilities: control files, renames and working directories."""
