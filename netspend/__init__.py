"""netspend: Spark jobs and DataFrame operators for cloud data-transfer spend.

The package turns billing line items and network flow records into daily and
hourly egress aggregates, reports and windows over them, fits and applies an
isolation forest to daily costs, joins incidents to the configuration, audit,
cost and flow context around them, plans remediations and alerts, audits
planned infrastructure changes against configuration policies, and runs the
aggregations incrementally or as Structured Streaming queries.

Subpackages:

* ``sources``   - declared schemas, table readers, file sinks and registration
* ``functions`` - column expressions (number and date parsing, IPv4, JSON)
* ``operators`` - DataFrame -> DataFrame transformations
* ``plans``     - end-to-end jobs and named queries over a folder of tables
* ``streaming`` - incremental and streaming versions of the jobs
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
