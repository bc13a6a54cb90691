"""PII detection and redaction using only built-in SQL functions, with no shuffle.

``candidates`` generates candidate spans and their features, ``detector`` fits and applies the boosted
trees that classify them, and ``examples`` generates synthetic data for users without labelled texts.
"""
