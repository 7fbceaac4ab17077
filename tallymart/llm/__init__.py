"""LLM training data preparation: language ID, counting, deduplication, filtering and mixing.

Each operator takes DataFrames, selects only the columns it needs and returns its own output
columns, so extra input columns never cause name collisions. Nothing else in the library depends
on this package.
"""
