"""Recipient selection for the next email appeal."""
