"""murmuration: Spark-native analytics for short-post feeds, logs, clickstreams and ratings.

Every job is a plain function from DataFrames (or a table folder) to a DataFrame, built
from Spark SQL expressions, joins, aggregations, window functions, Structured Streaming
and ``pyspark.ml``. Sub-packages:

- ``sources``: typed readers for the raw tables (line formats, JSON capture, streams).
- ``functions``: column expressions (word splitting, hashtags, bigrams, lenient dates, JSON).
- ``operators``: DataFrame-to-DataFrame building blocks (ranking, windows, joins, models).
- ``streaming``: restart-safe Structured Streaming jobs and their sinks.
- ``plans``: end-to-end jobs that read a folder of tables and return a result DataFrame.
"""

__version__ = "0.1.0"
