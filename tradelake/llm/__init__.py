"""Operators that turn a corpus of documents into training data for language models.

Unless stated otherwise, the input documents are a DataFrame with an integer `doc_id` and a string `text`. Other
columns may have any name: they are ignored, or passed through unchanged by functions that return documents. Empty
input produces an empty result with the usual schema, and a text may be any length that fits in a single task.

The rest of the library does not depend on this package.
"""
