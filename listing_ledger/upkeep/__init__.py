"""Table maintenance: incremental updates, plus cleaning and compaction of append-only tables."""
