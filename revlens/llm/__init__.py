"""Operators for preparing text corpora for language-model training.

Every module holds one operator: functions from DataFrames to DataFrames,
free of paths and table names.  ``queries`` applies them to a folder of
tables.  Nothing outside this subpackage imports it.
"""
