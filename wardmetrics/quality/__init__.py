"""Data quality checks for the staged tables and marts."""
