"""Column-level building blocks: JSON decoding, integer and time parsing."""
