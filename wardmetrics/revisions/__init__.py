"""Late-arriving corrections, applied incrementally without reloading or rebuilding the extract."""
