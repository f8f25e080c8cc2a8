"""sheaf: complaint analytics on Spark.

The package turns raw consumer-complaint records into dated fact rows, answers
linked cross-filter questions over them (facet counts, series, top-k, shares,
distributions), annotates free text sentence by sentence, and runs the same
annotation over a stream.  Everything is expressed with DataFrames, Spark SQL
functions and Structured Streaming so that Catalyst plans the work.

Sub-packages:

* ``sheaf.sources``   -- readers and writers (tables, CSV, JSON, documents, messages)
* ``sheaf.functions`` -- column-level helpers (dates, text, JSON, keys)
* ``sheaf.operators`` -- DataFrame -> DataFrame building blocks (selection, facets,
  ranking, statistics, series, hierarchy, annotation)
* ``sheaf.plans``     -- the named jobs, each a function of ``(spark, tables_dir)``
* ``sheaf.streaming`` -- Structured Streaming jobs with durable, restartable sinks
"""

__version__ = "0.1.0"
