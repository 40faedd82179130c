"""DataFrame operators: deduplication, cleaning, merge, marts, quality, profiles."""
