"""Readers and writers at the edges: landed tables, layers, pages, topic, CSV exports, serving store."""
