"""Jobs: read the input tables of a data folder, write the stored tables, return a result."""
