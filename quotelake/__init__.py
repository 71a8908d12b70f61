"""quotelake: a Spark engine for market price bars.

It conforms provider feeds into typed bars, stores each load as a dated
Parquet snapshot, refines the snapshots into daily figures with moving
averages, publishes the result as a table for Spark SQL, and keeps it current
with Structured Streaming.
"""
