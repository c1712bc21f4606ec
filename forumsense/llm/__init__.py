"""Preparation of training text for language models: filters, de-duplication, tokens, packing."""
