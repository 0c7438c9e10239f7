"""Email campaign engagement, rankings and gift attribution."""
