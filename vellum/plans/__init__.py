"""Named reports and jobs over a folder of input tables.

Every public function here takes ``(spark, tables)`` — a SparkSession and the folder that
holds ``<name>.parquet`` for each input table — plus keyword parameters with defaults,
and returns a DataFrame.  Jobs that also write take a warehouse location.
"""
