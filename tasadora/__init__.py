"""tasadora: property-listing analytics on Spark.

The package turns historical listing files, stored portal pages and chat
requests into tables: a cleaned sales history, a deduplicated live listings
snapshot, search results, comparable-sales valuations and bot answers.
Every operator is a DataFrame-in, DataFrame-out transformation, so Spark
plans, partitions and shuffles the work.

Subpackages:

* ``functions``  column expressions shared by the operators
* ``sources``    table readers and the history-file scan
* ``operators``  the transformations, one module per subject
* ``plans``      end-to-end batch jobs that read, transform and write
* ``streaming``  the same jobs as Structured Streaming queries
"""

__version__ = "0.1.0"
