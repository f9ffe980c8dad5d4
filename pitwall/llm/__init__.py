"""Operators that prepare text corpora for training language models.

Each module holds one operator over any DataFrame with a text column;
``jobs`` applies them to the stored ``documents`` table.
"""
