"""Table maintenance: file health, compaction, retention and scan costs."""
