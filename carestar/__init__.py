"""carestar: hospital-quality analytics on Spark.

Raw hospital and quality-measure feeds are cleaned, loaded into a star schema
(hospitals, measures, calendar, facts) and summarised into readmission,
length-of-stay, infection (CAUTI) and volume metrics.  Every step is a
DataFrame transformation, so Catalyst plans the joins, aggregations and
windows and the same code runs on a laptop or a large cluster.

Sub-packages:

- ``functions``: column expressions (cleaning, parsing, classification, rounding)
- ``sources``: feed scans (flat tables, JSON pages, CSV) and table sinks
- ``operators``: reusable DataFrame operators (dedup, keys, merges, trends)
- ``plans``: the star model, KPI views, reports, dashboard datasets, checks,
  incremental loads and the daily refresh
- ``streaming``: Structured Streaming versions of the landing and loads
"""

__version__ = "0.1.0"
