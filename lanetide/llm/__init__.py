"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame with an integer `doc_id` and a `text` column. Both are nullable, and duplicate rows are allowed.
"""
