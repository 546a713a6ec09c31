"""Report jobs configured by a JSON specification."""
