"""adpulse: Spark jobs for advertising request logs.

The library turns delivered, comma-separated ad-exchange log lines into a typed
Parquet table, names apps from a dictionary, and reports requests, bids, wins,
impressions, clicks and spend by area, app, device and time.  Every job is a
DataFrame plan, so the same code runs on a laptop or on a large cluster.

Packages:

* ``adpulse.functions`` - column expressions: number parsing, KPI rules,
  app naming, device keys and request times.
* ``adpulse.sources`` - readers and writers: raw text, Parquet tables,
  partitioned folders, JSON, JDBC and the versioned app store.
* ``adpulse.operators`` - DataFrame-to-DataFrame building blocks.
* ``adpulse.plans`` - runnable jobs, each taking a session and paths.
* ``adpulse.streaming`` - Structured Streaming versions of the ingest and
  report jobs.
"""

__version__ = "0.1.0"
