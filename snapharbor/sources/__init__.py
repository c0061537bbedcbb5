"""Data sources and sinks: tables, the ledger, the object store, queues, databases and the API."""
