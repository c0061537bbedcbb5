"""Staging: flatten landed snapshots into one table per dataset, and audit and maintain those tables."""
