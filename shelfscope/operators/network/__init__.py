"""Graph operators for the author network.

An edge runs from one author to another if any book of the second was released 1 to ``window``
years after any book of the first. "Influence" refers only to this proximity of release years.

The graph is dense: the edge count is quadratic in the number of authors, so edges are materialized
only on demand. Everything else is computed on cohorts of structurally equivalent authors, or
directly on release years.
"""
