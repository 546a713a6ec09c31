"""Data quality checks for invalid inputs and for rows that the reports drop or duplicate."""
