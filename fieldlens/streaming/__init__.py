"""Structured Streaming loaders that keep stored tables current as files arrive."""
