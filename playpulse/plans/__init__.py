"""Assembled plans and runnable jobs over a folder of source tables."""
