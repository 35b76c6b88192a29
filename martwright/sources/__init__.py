"""Reading inputs and writing stored tables."""
