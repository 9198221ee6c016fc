"""Structured Streaming jobs over the model-search log as workers write it."""
