"""Structured Streaming jobs.

Each job processes all available input, writes the result and stops; the next run resumes from its checkpoint. No job
sets a watermark, because rows arrive days late and must not be dropped.
"""
