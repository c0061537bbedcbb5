"""Backfills: convert typed specifications into queue messages, and plan, track and retry the resulting API calls."""
