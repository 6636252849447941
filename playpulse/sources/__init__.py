"""Source tables: declared schemas, readers, key checks and sinks."""
