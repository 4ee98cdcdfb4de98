"""paddock: racing-feed analytics on Apache Spark.

From the raw delivered records of a racing data feed (races, starts, horses,
payouts and the stallion register) it builds current tables, domain
extracts, jockey / sire / owner / trainer performance statistics, race
distribution reports, table profiles, feed-quality checks and model-ready
features, all as DataFrame plans that Spark distributes.

Layout:

* :mod:`paddock.sources` -- feed schemas, readers, catalog, stored tables;
* :mod:`paddock.functions` -- shared column expressions and code tables;
* :mod:`paddock.operators` -- DataFrame-to-DataFrame transforms;
* :mod:`paddock.plans` -- jobs over a feed folder, ready to run;
* :mod:`paddock.streaming` -- Structured Streaming versions of the merges
  and aggregates.
"""

__version__ = "0.1.0"
