"""Spark operators that prepare text corpora for language model training.

This subpackage is separate from the forecasting library, which never imports it. Its operators read
``doc_id`` and ``text`` from documents, and ``page_id``, ``url`` and ``html`` from pages. Operators that
annotate a table preserve every row, including duplicates, and all other columns; an output column
overwrites an input column of the same name. Empty input produces empty output.
"""
