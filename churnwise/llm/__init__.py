"""Preparation of text corpora for language-model training.

Each module holds one operator over a DataFrame of documents; ``queries`` applies them to the
``documents`` table with production parameters. Nothing else in the library imports this package.
"""
