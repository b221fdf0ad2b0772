"""Reading inputs, parsing provider responses, and writing tables."""
