"""Text corpus preparation for language-model training: filter, deduplicate, mix and pack.

Operators take and return DataFrames. Operators that add columns preserve all other input columns.
An input column with the same name as an added column is overwritten; no other name collisions can
occur.
"""
