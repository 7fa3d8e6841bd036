"""Structured Streaming versions of the stage load and of three marts."""
