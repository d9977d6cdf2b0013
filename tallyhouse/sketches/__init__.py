"""Approximate queries with documented error bounds, using compact sketches of large tables."""
