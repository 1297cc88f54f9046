"""Memory-bounded suffix sorting of a single shard within a task."""
