"""DataFrame-to-DataFrame operators.

``series``, ``overlap``, ``runs``, ``quantiles``, ``raster`` and ``graphs`` are generic building blocks that
stay parallel under heavy key skew. Each of the other modules applies them to one kind of data.
"""
