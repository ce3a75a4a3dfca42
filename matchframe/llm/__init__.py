"""Operators that prepare text corpora for training language models.

The operators take and return DataFrames. They read only the columns they specify, so other
columns may have any name. Unless documented otherwise, null text is treated as empty, empty input
produces empty output, and each input row produces one output row, even if its ID is null or
duplicated. Nothing else in the library imports this package.
"""
