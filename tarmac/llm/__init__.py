"""Operators that prepare text for training language models.

Each operator takes and returns DataFrames.  ``tarmac.llm.jobs`` applies them to
the tables of a data folder.  Nothing outside this subpackage imports it.
"""
