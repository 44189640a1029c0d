"""Reading the raw tables and writing output tables."""
