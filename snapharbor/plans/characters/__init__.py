"""Historical reports on characters, accounts and achievements, built from the daily snapshots."""
