"""Warehouse batch jobs (load, build, reconcile and model), run individually or as one refresh."""
