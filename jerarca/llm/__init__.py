"""Operators for preparing language-model training data: deduplication, filtering,
extraction, tokenisation, packing, sharding and vector search over Spark tables."""
