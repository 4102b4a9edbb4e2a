"""Validate and read CSV files from individual sites, and compare them with the warehouse."""
