"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (or web pages) and
the job that applies it to a data folder. Operators read the id and text
columns they are told to read and ignore every other column. A null text
counts as empty unless the operator says otherwise.
"""
