"""Batch jobs. Each is a function ``job(spark, source_dir, ...)`` that returns its main result.

Jobs that write output take an ``output_dir``, the root of a :class:`~tallyloom.sources.store.TableStore`.
If it is omitted, they write to a new directory in the shared scratch space.

Where a result can be expressed in plain SQL, a reference query in DuckDB's dialect is stored next to the
job under the same name. The tests compare the job's output against that query.
"""
