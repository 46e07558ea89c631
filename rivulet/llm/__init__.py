"""Operators for preparing language-model training data.

Each module holds one operator with its general interface and the jobs that
apply it to a folder of Parquet tables.  Nothing else in the library imports
this subpackage.
"""
