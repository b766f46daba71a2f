"""Jobs: functions that take a SparkSession and a data directory and return a DataFrame.

Jobs that write output accept an `output_dir` and write each output under a fixed name inside it.
If it is omitted, they use a new directory under `spark.checkpoint.dir`.
"""
