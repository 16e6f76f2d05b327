"""Table maintenance: reconciliation against the event history, backfills and compaction."""
