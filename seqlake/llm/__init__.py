"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. `seqlake.llm.queries` applies each operator
to the input tables with its production parameters.
"""
