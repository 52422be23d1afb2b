"""Structured Streaming versions of the reports and the lander."""
