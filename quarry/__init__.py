"""quarry: batch and streaming analytics jobs written as Spark DataFrame plans.

The library covers four families of work over line-oriented raw inputs:

* weather readings (headerless daily CSV lines): parsing with quarantine,
  per-station / per-element / per-year means, latest-version resolution,
  calendar and window analytics, approximate statistics and a regression tree;
* wiki page dumps (``name:html`` lines): anchor extraction, link resolution,
  adjacency, PageRank variants, components and link reports;
* plain text lines: tokenisation, word counts, n-grams, document statistics
  and sketches;
* sampling (Bernoulli, hash-seeded, stratified and fixed-size).

Every operator takes and returns DataFrames; the caller owns the SparkSession.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
