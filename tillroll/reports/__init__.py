"""The weekly, monthly and yearly sales reports, their layouts and their delivery."""
