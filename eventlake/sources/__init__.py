"""Readers, writers, landing and the catalog of layer tables."""
