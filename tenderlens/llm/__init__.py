"""Operators that clean, deduplicate and encode text corpora for model training."""
