"""Pipeline monitoring: alerts, lineage, task runs and the vendor feed."""
