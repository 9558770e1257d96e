"""Spark jobs for analysing supplier payments published by public bodies.

``functions`` provides column expressions and ``primitives`` provides skew-tolerant joins, ranks
and quantiles. ``sources`` handles I/O, ``operators`` and ``learning`` contain DataFrame
transformations, ``streaming`` updates results incrementally, and ``plans`` composes these into
jobs that run on a directory of tables.
"""

__version__ = "0.1.0"
