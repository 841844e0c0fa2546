"""Text corpus preparation for LLM training: filtering, deduplication, mixing, tokenization and search."""
