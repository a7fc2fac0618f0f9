"""Structured Streaming over the record feed."""
