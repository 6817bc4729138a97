"""Preparing text corpora for training language models.

Each module holds one operator over DataFrames of documents, web pages or
vectors; ``queries`` applies them to a folder of tables.  An operator reads
only the columns it names, so other columns of its input, whatever they are
called, neither disturb it nor reach its result.
"""
