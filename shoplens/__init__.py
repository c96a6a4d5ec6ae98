"""shoplens: retail and web-traffic analytics on Spark DataFrames.

The package is organised by what each part does:

* ``sources``   - readers that turn raw tables and files into typed rows, with
                  malformed input set aside in a quarantine output, plus the
                  sinks (text, JDBC, wide-column cells, catalog, message topics).
* ``functions`` - column expressions shared by the jobs (splitting, tokenizing,
                  byte codecs, the calendar dimension, JSON envelopes).
* ``operators`` - reusable DataFrame operators (top-k, argmax with ties,
                  dense numbering, sampling, partition layout, NaN average,
                  log-structured upsert).
* ``plans``     - the batch jobs: sales reports, click rankings, word counts,
                  member exports, contacts and offsets, recommender inputs.
* ``streaming`` - Structured Streaming jobs and sources: windowed and running
                  counts, per-record running counts, resumable ingestion and a
                  user-defined line source.

Every job is a plain function from DataFrames (or paths) to a DataFrame, so a
caller can chain, explain or write the result like any other DataFrame.
"""

__version__ = "0.1.0"
