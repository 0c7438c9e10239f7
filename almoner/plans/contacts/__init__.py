"""Contact identity resolution and win-back mailing lists."""
