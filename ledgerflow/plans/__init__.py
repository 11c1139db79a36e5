"""Multi-step runs over catalog tables: the layered run and its incremental forms."""
