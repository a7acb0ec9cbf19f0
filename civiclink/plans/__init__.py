"""Jobs: each reads the record tables from a folder and returns the DataFrame it computes."""
