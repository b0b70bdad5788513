"""Jobs over the feeds, each a function of (spark, tables folder) returning a DataFrame."""
