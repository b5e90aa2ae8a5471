"""Column-level helpers: text cleaning, number parsing, hashing, scoring, time."""
