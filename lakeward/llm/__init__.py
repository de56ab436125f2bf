"""Preparing text corpora for language models: filtering, de-duplication, scoring and packing."""
