"""DataFrame-to-DataFrame operators: refine, windows, serving, exports, dashboard, quality, ingest."""
