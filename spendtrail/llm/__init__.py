"""Operators that prepare text corpora for language-model training.

Each module holds one operator working on any DataFrame with the columns it
names; ``queries`` applies them to the corpus tables of a data folder.
"""
