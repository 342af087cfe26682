"""Table-level queries and end-to-end jobs, each taking ``(spark, data_dir)`` or paths."""
