"""Operators that prepare text for training language models: packing, filters, tokens, duplicates, archives."""
