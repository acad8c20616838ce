"""Preparing text for training language models: cleaning, de-duplication, mixing, packing and search."""
