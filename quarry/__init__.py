"""quarry: data-mining jobs over review-site and survey data, written as Spark DataFrame plans.

Subpackages:

* ``sources``   -- readers for the raw tables and files, and the report writers.
* ``functions`` -- column expressions (parsing, clamping, tokenising, vector maths).
* ``operators`` -- reusable DataFrame-to-DataFrame steps (filters, joins, ranking, id encoding).
* ``plans``     -- the analytics jobs: survey statistics, itemset mining, rating prediction,
  text clustering and numeric clustering.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
