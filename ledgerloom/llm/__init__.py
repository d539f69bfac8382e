"""Preparation of text for training language models: cleaning, scoring and packing of document tables."""
