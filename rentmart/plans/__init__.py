"""Whole jobs that write: keyed loads, the mart refresh and the scheduled run."""
