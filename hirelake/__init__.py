"""hirelake: Spark-native jobs for job-offer data.

Raw sightings of job offers (API responses, topic messages, fetched pages)
land in an append-only bronze layer; daily jobs clean, deduplicate and
upsert them into silver tables, and reports answer questions about skill
demand, salaries and hiring trends.  Everything is expressed with Spark
DataFrames so the same code runs on a laptop and on a large cluster.

Sub-packages:

* ``functions``  - Column builders (JSON reads, text cleaning, keys, salaries).
* ``operators``  - DataFrame-to-DataFrame steps (lookback, newest-per-key,
  merges, filters, approximate summaries, page parsing).
* ``sources``    - readers and writers: tables, envelopes, sitemaps,
  manifests, crawl logs, bronze and silver sinks.
* ``plans``      - complete jobs and reports that read a folder of tables.
* ``streaming``  - Structured Streaming loaders and running counts.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
