"""Jobs over a snapshot folder: each takes (spark, folder) and returns a DataFrame."""
