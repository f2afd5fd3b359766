"""ridgeline: listing tables to a ridge-regression price model, on Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (deduplication,
numbering, quantiles, features, ridge), ``sources`` (tables, CSV, staged tables,
model store, prediction files), ``plans`` (the training and scoring jobs and the
reports) and ``streaming`` (the same jobs on streams).  ``ridgeline.spec`` holds
the description of a listings table; ``ridgeline.model`` the fitted model.
"""
