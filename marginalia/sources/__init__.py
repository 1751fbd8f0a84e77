"""Scans of export line tables, CSV and clippings framing, and the library store."""
