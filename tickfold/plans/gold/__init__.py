"""Gold reporting tables, computed from all silver rows without deduplication."""
