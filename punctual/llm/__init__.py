"""Operators that turn a text corpus into training data for language models.

They take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise,
null text is treated as empty, IDs may be null or duplicated, empty input produces empty output,
and extra columns never cause conflicts, whatever their names. Text is never truncated: a multi-megabyte
document is processed in its own slice, and its task needs memory proportional to the document's size.
"""
