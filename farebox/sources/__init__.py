"""Reading and writing the lake: raw months, staging, marts, typed tables, catalog, exports."""
