"""Preparing text for training language models: filters, copies, mixing, tokens, archives."""
