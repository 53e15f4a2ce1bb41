"""Operators that prepare large text, page and vector tables for training language models."""
