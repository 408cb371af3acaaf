"""Structured Streaming over bronze: raw streams and checkpointed silver flows."""
