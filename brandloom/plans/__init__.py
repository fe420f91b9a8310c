"""Jobs: each reads `Inputs`, applies operators and models, and writes to a `Warehouse`."""
