"""Jobs that maintain the warehouse, and the named queries over it."""
