"""Column expressions composed of built-in Spark functions. Nothing here reads or shuffles data."""
