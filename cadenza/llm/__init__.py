"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns Spark DataFrames;
``queries`` applies them to whole tables of a folder.  Nothing else in the
library imports this subpackage.
"""
