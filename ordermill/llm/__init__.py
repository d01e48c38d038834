"""Operators for preparing language-model training text, each a Spark job over a table of documents.

Every operator takes DataFrames and column names and keeps its own general
interface; ``ordermill.llm.queries`` applies them to the ``documents`` table.
"""
