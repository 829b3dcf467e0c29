"""LLM enrichment of log templates: batching, model calls from executors, and response validation."""
