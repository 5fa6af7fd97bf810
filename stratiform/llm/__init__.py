"""Operators for preparing large text corpora: scoring, de-duplication, search, tokenizing, archiving and mixing."""
