"""ferrule: Spark jobs for an industrial-parts distributor's data.

Three areas, all written as DataFrame functions:

* warehouse: six CSV feeds -> validated raw tables -> dimensions -> sales and
  purchase facts -> five sales and margin marts;
* catalog: multilingual supplier CSV files -> one cleaned, de-duplicated
  product catalog with per-file load-quality metrics;
* telemetry: metric samples, StatsD events and container logs -> name
  mapping, roll-ups, rates, alert rules, routing and notifications.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
