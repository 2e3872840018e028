"""Preparation of text for training language models: scoring, filtering,
de-duplication, mixing, packing and ordering of whole document tables."""
