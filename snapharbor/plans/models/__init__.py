"""Lightweight models trained on the collected data: failure risk, build clustering and achievement recommendations."""
