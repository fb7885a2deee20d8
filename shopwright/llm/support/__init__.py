"""What several operators share: running array code in tasks, and comparing rows within buckets."""
