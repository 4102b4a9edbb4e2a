"""The five yearly quality measures, their underlying populations and readings, and CSV export."""
