"""Corpus preparation for language-model training: the operators and their jobs."""
