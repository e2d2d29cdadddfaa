"""Operators that prepare text for language-model training, and their queries.

Nothing outside this package imports it. Every operator takes DataFrames and
parameters and returns a DataFrame; ``passflow.llm.queries`` applies each to
the table it is meant for.
"""
