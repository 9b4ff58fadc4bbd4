"""Patient identity resolution for duplicate registrations that exact deduplication misses."""
