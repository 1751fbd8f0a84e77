"""Relational operators of the ingest: numbering, rejects, books, annotations, analysis."""
