"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables of a folder. Documents come as rows with ``doc_id`` and
``text``; other columns are carried along or ignored, as each operator says.
"""
