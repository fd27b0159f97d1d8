"""End-to-end jobs for the shop dataset.

Every public function takes a SparkSession and a directory of shop tables, and returns a DataFrame.
Jobs that persist data write to a new directory under `spark.checkpoint.dir` and return the data
read back from it. Streaming jobs replay a stored table in several batches, restarting between
batches, so they also exercise recovery.

Each module has a companion `*_sql` module with independent DuckDB queries for the same results.
"""
