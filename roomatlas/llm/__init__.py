"""Operators for preparing text corpora for language-model training.

Each module holds one operator as functions that take and return DataFrames.  ``queries``
holds one thin job per operator over a folder of tables.
"""
