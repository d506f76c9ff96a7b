"""Spark-native batch analytics for two table workloads.

* League analytics over a raw match-results feed: deduplication of re-reported
  matches, standings, form tables, head-to-head records, feed quality reports and
  streaming standings.
* Customer churn scoring: cleaning and joining customer tables, profiling, model
  training, tuning and evaluation, and batch or streaming scoring that turns churn
  probabilities into incentive tiers.

Every operator takes and returns Spark DataFrames and is expressed with the public
DataFrame, SQL, ML and Structured Streaming APIs, so Catalyst plans the work and it
scales with the cluster. The caller owns the SparkSession.
"""

__version__ = "0.1.0"
