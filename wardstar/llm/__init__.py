"""Building language-model training data: sharding, deduplication, filtering, mixing, tokenizing."""
