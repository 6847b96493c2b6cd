"""Operators for cleaning and mixing large text corpora, and the jobs that apply them."""
