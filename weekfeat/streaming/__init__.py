"""Incremental jobs that process files as they land and resume from a checkpoint."""
