"""Models fitted to sales data: estimates, forecasts, segments and recommendations."""
