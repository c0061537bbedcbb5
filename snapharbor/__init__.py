"""Spark jobs that turn JSON snapshots of a game-statistics API into analytics-ready tables."""

__version__ = "0.1.0"
