"""Fundraising analytics on Spark: donor personas, email campaign results and church giving."""

# Default reference year for dormancy, current-year metrics and forecasts.
# The system clock is never used, so results stay reproducible.
DEFAULT_AS_OF_YEAR = 2024
