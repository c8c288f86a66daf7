"""Structured Streaming versions of the Bronze, Silver and Gold layers."""
