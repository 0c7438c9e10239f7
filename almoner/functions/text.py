"""Normalise labels and names for comparison."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so that distinct non-ASCII characters never collide."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
