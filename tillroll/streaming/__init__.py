"""Structured Streaming jobs. They never drop late data, and they restart without data loss or duplicates."""
