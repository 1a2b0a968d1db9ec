"""Preparing text for language-model training: filters, near-duplicate removal, scoring, packing.

Each module holds one operator: a function from DataFrames to a DataFrame that works at any
size. ``jobs`` applies the operators to a folder of tables. Texts are taken whole, a null
text counts as empty, and input columns that an operator doesn't name are ignored.
"""
