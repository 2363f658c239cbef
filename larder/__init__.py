"""larder: recipe and nutrition analytics on Spark.

A bronze / silver / gold pipeline expressed with DataFrames and built-in
Spark SQL functions:

* ``sources``   reading tables, landed search-API pages and published snapshots
* ``functions`` column expressions (Python-compatible strip and title case,
  the ingredient-name rules, unit aliases, rounding)
* ``operators`` pure ``DataFrame -> DataFrame`` transformations for each stage
* ``plans``     the jobs that compose operators, write tables and publish them
* ``streaming`` the same jobs as restartable Structured Streaming queries
"""

__version__ = "0.1.0"
