"""Convert staged feed text into typed, deduplicated rows and track every rejected or duplicate row."""
