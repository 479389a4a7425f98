"""Data sources and sinks: landed files, the warehouse and exports."""
