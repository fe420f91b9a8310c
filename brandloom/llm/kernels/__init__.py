"""Array routines that the operators run inside tasks, each on a bounded slice of the data."""
