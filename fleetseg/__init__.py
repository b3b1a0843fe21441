"""fleetseg: segment vehicle certification records with k-means and rank the makers of a cluster.

The package is a set of DataFrame operators (``functions``, ``sources``,
``operators``), end-to-end batch jobs built from them (``plans``) and
Structured Streaming versions of the jobs (``streaming``).  Every heavy step
runs as a Spark plan; the driver only ever holds a model's few centres and
small, bounded results.
"""

__all__ = ["layout"]
