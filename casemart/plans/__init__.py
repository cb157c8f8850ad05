"""Build the star schema from source tables: flatten, stage, conform and store."""
