"""Spark library for weighted indicators tracked against targets on a bronze/silver/gold lake.

Modules:
    sources    -- reading source tables, dated snapshots, the event log, catalog publishing, inventories
    functions  -- column expressions: null-safe flags, weighted-rate sums, the event contract checks
    operators  -- DataFrame -> DataFrame building blocks (transform, targets, indicators, quality, profile, ranking)
    plans      -- the literacy indicator wired from those blocks: silver, gold and report queries
    streaming  -- Structured Streaming ingestion of raw messages and the running estimate
    jobs       -- the batch jobs that move data between lake layers and report on each run
"""

__version__ = "0.1.0"
