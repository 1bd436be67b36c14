"""Operators that prepare a corpus for training a language model.

Each module implements one operator, which takes and returns DataFrames. ``queries`` applies them to
a directory of tables, and ``support`` contains shared utilities. Nothing else in the library imports
this package.

A documents DataFrame has an integer ``doc_id`` and a ``text`` column, both of which may contain
nulls or duplicates. Other columns never affect the result, regardless of their names. Operators that
pass input columns through preserve all of them, except that an added column overwrites an input
column of the same name.
"""
