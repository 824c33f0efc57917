"""Operators that prepare LLM training data from a web crawl. The rest of the library doesn't depend on them.

Documents are rows with an integer ``doc_id`` and a string ``text``. Words are delimited by ASCII
whitespace: the space and the control characters from tab to carriage return.
"""
