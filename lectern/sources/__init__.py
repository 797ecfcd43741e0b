"""Reading and writing tables: inputs, the snapshot lake and versioned tables."""
