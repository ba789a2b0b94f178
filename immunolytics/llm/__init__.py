"""Preparation of text corpora for language-model training: filtering, de-duplication, mixing, search and tokenising."""
