"""Structured Streaming jobs that update stored tables incrementally.

Each job processes the files that have arrived since its last run in micro-batches and returns the
result. Schedule it with the same ``output_dir``, or run it as a long-running streaming query::

    daily_performance(store).start(read_prediction_stream(spark, source_dir), "5 minutes")

Records may arrive months late and must still be counted, so no job uses a watermark. All state is
persisted in stored tables rather than held on the executors.
"""
