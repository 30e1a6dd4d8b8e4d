"""marquee: ratings analytics and recommendation on Apache Spark.

The library turns a movie catalogue, user ratings, user tags, a labelled review
corpus, raw JSON review records and a service request log into typed tables,
reception reports, genre rankings, user profiles and ALS recommendations.

Layout:

* ``sources``   - fixed table schemas, readers and the table/model store.
* ``functions`` - column expressions (rating parsing, shares, JSON fields).
* ``operators`` - lazy ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - runnable jobs of ``(spark, tables_dir)`` that read the input
  tables from a folder, run one job end to end and return its result.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

import sys

from pyspark import cloudpickle

# Ship the package's own Python functions (the pandas UDFs) to executors by
# value, so a job runs whether or not the package is installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
