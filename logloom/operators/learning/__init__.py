"""Machine learning models trained on logs and past LLM verdicts."""
