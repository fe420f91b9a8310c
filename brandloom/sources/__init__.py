"""I/O for the shop's input tables, output tables, text files and intermediate data."""
