"""Table schemas, readers and snapshot storage."""
