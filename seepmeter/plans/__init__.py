"""Shared query patterns that keep operators from processing a hot key in a single task."""
