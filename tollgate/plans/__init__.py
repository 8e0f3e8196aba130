"""Jobs over the landed tables: each takes (spark, tables_dir) and returns a DataFrame."""
