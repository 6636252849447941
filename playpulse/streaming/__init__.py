"""Incremental versions of the session and checkout feeds."""
