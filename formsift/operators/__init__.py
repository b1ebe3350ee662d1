"""DataFrame operators parameterized by column names, tokens and thresholds."""
