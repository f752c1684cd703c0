"""DataFrame-to-DataFrame transformations, independent of storage paths.

Spark's skew join optimisation only applies when both sides of the join come from a plain shuffle. Materialise an
aggregated lookup table before passing it to an operator that joins it with events or ratings.
"""
