"""Preparing text for language-model training: filtering, cleaning, mixing, encoding and search."""
