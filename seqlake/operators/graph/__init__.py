"""Graph algorithms on DataFrames.

``edges`` are undirected and listed once; ``arcs`` are directed. Both have string columns ``src``
and ``dst``, with no duplicates or self-loops unless a function says otherwise. Vertices are
keyed by ``id``.
"""
