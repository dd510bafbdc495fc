"""DataFrame operators: history, reconciliation, checks and landing monitoring."""
