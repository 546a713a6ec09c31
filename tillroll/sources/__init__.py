"""Readers and schemas for the input tables."""
