"""Analyst tools (load, search, query, plot, monitor) and predefined queries on the archive."""
