"""Pseudonymised extracts for sharing with analysts outside the charity."""
