"""Operators that turn crawled text into training data for language models.

Each module is one operator with a general interface over DataFrames;
``jobs`` applies them to whole tables.  Nothing else in the library imports
this subpackage.
"""
