"""Readers for external data sources: the message feed, event archives and card files."""
