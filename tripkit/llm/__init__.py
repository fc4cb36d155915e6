"""Operators for preparing language-model training data.

Each module holds one operator that works on any DataFrame with a text column;
``jobs`` applies them to the tables of a data folder. Nothing else in the library
imports this package.
"""
