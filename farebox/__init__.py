"""farebox: batch analytics for metered trip records on Apache Spark.

Raw monthly trip files are landed, cleaned and enriched into a partitioned
staging area, aggregated into five summary marts, loaded into typed tables,
and served as reports, dashboard datasets, reconciliation checks, profiles and
CSV exports.  Job-run, metric and cost records feed the monitoring analytics.
"""
