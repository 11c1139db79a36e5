"""Reading landed data and writing catalog tables."""
