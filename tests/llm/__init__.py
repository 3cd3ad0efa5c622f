"""Corpus operator tests. ``TOKENIZER_DIR`` must point to the tokenizer vocabulary directory."""
