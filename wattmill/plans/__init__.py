"""Jobs that modify a warehouse: initialize, archive, ingest, replay and expire."""
