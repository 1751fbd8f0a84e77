"""marginalia: load reading-annotation exports into a deduplicated library with Spark.

E-reader clippings files and web highlight CSV exports arrive as line tables. The
jobs in this package frame them into records, parse them into typed mentions,
quarantine bad records, resolve book identity across sources in arrival order,
merge annotations into a stored library, and write the library as snapshots.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
