"""Streaming and incremental versions of the layer plans."""
