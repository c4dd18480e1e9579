"""Column-level helpers: missing values, time parsing, calendar buckets, ratios."""
