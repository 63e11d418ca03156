"""Column expressions: time bucketing, text tokenising, parsing and decoding."""
