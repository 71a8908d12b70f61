"""Structured Streaming jobs that keep zones and reports current."""
