"""The load ledger: update load statuses and report on backlog, gaps and failures."""
