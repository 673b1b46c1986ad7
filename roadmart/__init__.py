"""roadmart: a Spark-native road-traffic star-schema mart.

The package turns landed batch extracts (streets, camera violation counts,
segment congestion history, crash reports) and a live congestion feed into
five dimensions and three facts, plus the audits and reports a traffic data
team runs over them.

Layout:
  functions/  column expressions (text clean-up, time keys, message decoding)
  operators/  generic DataFrame operators (keys, dedup, lookups, quality audits)
  sources/    landed files, JDBC, message topics and CSV exports
  plans/      the mart: dimension and fact builders, reports and audits
  streaming/  Structured Streaming loads and the feed producer logic
  jobs.py     one function per named job, taking (spark, root)
"""

__all__ = ["jobs"]
