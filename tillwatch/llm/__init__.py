"""Operators that turn a raw text corpus into training data for language models.

Inputs are document DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise, null text is treated
as empty, null is a valid ID, each input row produces one output row, and empty input produces empty output.
Output columns overwrite input columns of the same name; all other columns pass through unchanged.

Nothing else in the library imports this package.
"""
