"""Validate raw documents to produce valid rows, rejected rows and batch verdicts.

Each source's `check` returns its *lines*: one row per parse attempt, numbered by `row_no`, with a `fault`
that is null if the record is valid. Lines without a `row_no` are not parse attempts. They carry
document-level status for the circuit breakers, such as whether the document is corrupt or empty,
so a single pass over the documents feeds the verdicts, the quarantine and the silver table.
"""
