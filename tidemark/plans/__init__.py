"""Jobs: replication cycles and table-level work built from the operators."""
