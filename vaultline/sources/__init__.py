"""Readers of the landed and replicated tables, the log selector and the change feed."""
