"""quoteloom: FX quote analytics on Spark.

Decodes FIX-style ``tag=value`` quote lines, sets aside malformed and
out-of-order quotes, prices them with exact decimal mids and builds
one-minute OHLC bars, per-instrument tenor curves and minute snapshots,
both as batch jobs over stored tables and as Structured Streaming jobs.

Every function takes and returns Spark DataFrames; the work runs on the
executors as Catalyst plans.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
