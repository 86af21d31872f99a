"""Typed table readers and the on-disk layout of a feature store."""
