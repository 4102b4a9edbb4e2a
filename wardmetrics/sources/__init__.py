"""I/O for table folders, CSV extracts, code lists and incrementally updated tables."""
