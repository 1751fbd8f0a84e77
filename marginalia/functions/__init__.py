"""Column expressions used by the jobs: parsing, normalisation and encoding."""
