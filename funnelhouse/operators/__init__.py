"""DataFrame operators not built into Spark. None requires all rows for a key to be processed in a single task."""
