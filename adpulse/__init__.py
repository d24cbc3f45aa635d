"""adpulse: marketing-attribution jobs on Spark.

Landing tables (two ad-cost feeds, a pageview log and credit-lead funnel
exports) are parsed into typed raw tables, merged into current tables and
joined into spend, traffic and attribution reports.  Every job is a function
from DataFrames (or a landing folder) to a DataFrame built from built-in
Spark expressions, so Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
