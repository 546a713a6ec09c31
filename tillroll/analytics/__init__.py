"""Analyses that build on the reports: subtotals, trends, rankings, pricing, assortment and planning."""
