"""The analyses of the star schema, each a function returning a DataFrame."""
