"""Promotion: merge staged loads into the target tables, keeping the latest snapshot of each key."""
