"""Trade analytics, computed on deduplicated trades."""
