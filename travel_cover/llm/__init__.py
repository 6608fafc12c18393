"""Preparing language-model training data: quality and toxicity filters,
near-duplicate groups, tokenising, packing, archives, vector search, URL
rules, token totals and shards."""
