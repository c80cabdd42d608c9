"""mediascope: multilingual chat, tweet and news analytics on Spark.

The package is organised by what a piece of code works on:

- ``functions``: ``Column -> Column`` helpers (text cleaning, dates, keys, scores).
- ``sources``: readers with declared schemas, and writers for stage outputs.
- ``operators``: ``DataFrame -> DataFrame`` building blocks (dedupe, filters,
  aggregates, rankings, lookups, graphs, topic models, model scoring, HTML).
- ``plans``: the jobs a data team runs, each reading named tables from a folder.
- ``streaming``: Structured Streaming versions of ingest and counting.
"""

from mediascope.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
