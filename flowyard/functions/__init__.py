"""Column-level helpers: timestamp parsing, text cleaning, JSON fields, binning."""
