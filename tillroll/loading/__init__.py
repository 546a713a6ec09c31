"""Load sales and products, and keep the stored tables up to date."""
