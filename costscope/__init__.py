"""costscope: cloud compute cost analytics as Spark DataFrame operators.

The package prices raw billing usage, combines it with infrastructure cost
exports, detects anomalies and forecasts spend per project, recommends
savings, and reports on cost trends, pipeline health and access activity.

Layout:

* ``sources``    declared schemas and readers for the input tables and exports
* ``functions``  reusable column expressions and per-group model fits
* ``operators``  ``DataFrame -> DataFrame`` building blocks
* ``plans``      named queries and scheduled jobs over a folder of tables
* ``streaming``  incremental maintenance of the cost table from a usage stream
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
