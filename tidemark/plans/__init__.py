"""Business logic: staging, marts, timeline, reports, metrics, billing, history,
sequences, quality, modeling and the daily refresh.  :mod:`tidemark.plans.jobs`
has one ``(spark, data_dir)`` entry point per query."""
