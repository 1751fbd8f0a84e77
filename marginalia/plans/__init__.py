"""End-to-end jobs: loading exports into a library, and the queries over a load."""
