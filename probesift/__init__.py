"""Feature selection for binary classification on Spark.

The library types training and validation tables from a data dictionary, fits
gradient-boosted trees with Spark ML, reports ROC AUC, precision-recall AUC and
variable importance, traces quality along ranked feature prefixes, and removes
features that matter less than a random probe column.  It also reads and
checks the history of model reports those runs write.

Every function takes DataFrames (or a SparkSession and paths) and returns
DataFrames; importing the package has no side effects.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
