"""Monitoring of the API and its consumers: request rates, outages, latency and quota usage."""
