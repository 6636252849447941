"""Engagement, retention and monetization KPIs for an online game, as Spark jobs.

Build blocks live in `operators` (DataFrame -> DataFrame), column expressions
in `functions`, table access in `sources`, assembled plans and runnable jobs in
`plans`, and incremental versions of the feeds in `streaming`.
"""
