"""Operators that clean, score and tokenize text for training language models."""
