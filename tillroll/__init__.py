"""Retail sales reporting on Apache Spark: from point-of-sale exports to weekly and yearly reports."""

__version__ = "0.1.0"
