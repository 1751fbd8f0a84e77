"""Keeping a library current while export files arrive, with Structured Streaming."""
