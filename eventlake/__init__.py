"""eventlake: load and analyse feeds of geolocated events with Spark.

A feed arrives as GeoJSON FeatureCollections fetched in time windows. The
library parses those documents, keeps the latest version of every event,
normalises events into surrogate-keyed relational tables, loads them
incrementally (in batch or as a stream), checks their keys and answers
questions about magnitude, time of day, depth, networks and regions.

Subpackages:

* ``functions`` -- column expressions (time conversion, list splitting, bins).
* ``sources``   -- readers and writers (tables, GeoJSON, feed fetcher, JDBC).
* ``operators`` -- reusable DataFrame operators (latest versions, dense keys,
  normalisation, graph components, integrity checks).
* ``plans``     -- the analyses and jobs, each a function of DataFrames.
* ``streaming`` -- Structured Streaming versions of the load and the reports.

Functions that run inside tasks travel with the job, so the executors need the
third-party libraries but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
