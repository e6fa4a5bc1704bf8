"""Operators that prepare text for training language models: extraction, cleaning,
deduplication, scoring, mixing and tokenisation of document tables."""
