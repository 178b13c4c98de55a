"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
``documents``, ``pages`` and ``benchmark`` tables of one folder.
"""
