"""End-to-end queries and jobs. Each query takes (spark, tables_dir) and returns a DataFrame."""
