"""Named measures over the star schema, and reports that evaluate them with any grouping and filters."""
