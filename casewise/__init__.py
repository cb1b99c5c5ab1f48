"""casewise: case-level outcome analytics on Spark.

Profiles and cleans large case-record feeds with several kinds of missing
value, folds re-deliveries into current records, enriches cases with regional
climate normals and county population density, draws reproducible samples and
splits, trains class-weighted boosted trees, scores and evaluates
tree ensembles given as node tables, and explains them with exact TreeSHAP
attributions -- all as DataFrame jobs that scale with the data.
"""

__version__ = "0.1.0"
