"""Store and profile the character-level documents fetched by backfills, and convert them to tables."""
