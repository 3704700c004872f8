"""Structured Streaming jobs over a landing folder of the transaction feed."""
