"""logfit: web-log mining, table preparation and linear models on Spark DataFrames.

Every operator takes and returns DataFrames and runs on the caller's SparkSession;
nothing here changes session settings.  Sub-packages:

* ``sources``   - readers and writers (text, gzip, CSV, Parquet, log files with line numbers)
* ``functions`` - column expressions (log-line parsing, strict number casts, key hashes, names)
* ``operators`` - table operators (profiles, top-k, splits, vectors, features, models, sketches)
* ``plans``     - named jobs over the project's tables, each a function of (spark, data_dir)
* ``streaming`` - incremental ingest and event-time counts with Structured Streaming
"""

__version__ = "0.1.0"
