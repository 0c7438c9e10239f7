"""Generic operators that Spark lacks or that need care at scale. They contain no fundraising logic."""
