"""The full report job, which builds the persona, campaign and church tables from six CSV extracts."""
