"""runledger: Spark jobs over the run history of a batch scheduler.

The library turns the records a workflow scheduler and its short-lived Spark
clusters leave behind -- schedules, runs, task attempts, task results, step
status polls, uploads, scripts and task logs -- into answers: which steps
succeeded, which intervals still need a backfill, which tasks are flaky, which
clusters cost money while idle, what the logs say went wrong.

Layout:

* ``sources``   -- readers with declared schemas (tables, days, object trees, log trees, JDBC)
* ``functions`` -- column expressions (poll verdicts, log-line parsing, JSON values, paths)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``sinks``     -- writers (partition replacement, upserts, object stores)
* ``plans``     -- the runnable jobs, each ``job(spark, root) -> DataFrame``
* ``streaming`` -- Structured Streaming versions of the status and log jobs
"""

__version__ = "0.1.0"
