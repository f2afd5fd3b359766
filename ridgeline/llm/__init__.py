"""Operators for preparing text corpora: language, quality, copies, personal data, tokens, packing."""
