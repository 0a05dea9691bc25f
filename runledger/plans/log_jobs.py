"""Task-log jobs: levels, top errors, tracebacks, silences, file index and failure reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.functions.logline import ERROR, with_parsed
from runledger.functions.names import trimmed
from runledger.operators.heavy import heavy_hitters
from runledger.operators.sequences import consecutive_pairs
from runledger.session import ensure_utc
from runledger.sources.tables import read_table

# Parsed log lines: the pattern, its time, and the message after the first ' - '.
LOG_PARSE_CTE_SQL = r"""lp AS (
  SELECT log_path, line_no, line,
         regexp_matches(line, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})\] \{([^}]*):(\d+)\} ([A-Z]+) - ') AS m,
         regexp_extract(line, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})\] \{([^}]*):(\d+)\} ([A-Z]+) - ', 1) AS ts_s,
         regexp_extract(line, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})\] \{([^}]*):(\d+)\} ([A-Z]+) - ', 2) AS f_s,
         regexp_extract(line, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})\] \{([^}]*):(\d+)\} ([A-Z]+) - ', 3) AS n_s,
         regexp_extract(line, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})\] \{([^}]*):(\d+)\} ([A-Z]+) - ', 4) AS l_s
  FROM log_lines),
parsed AS (
  SELECT log_path, line_no, line,
         split_part(log_path, '/', 1) AS dag_id, split_part(log_path, '/', 2) AS task_id,
         m AND try_strptime(ts_s, '%Y-%m-%d %H:%M:%S,%g') IS NOT NULL AS ok,
         CASE WHEN m THEN CAST(try_strptime(ts_s, '%Y-%m-%d %H:%M:%S,%g') AS TIMESTAMPTZ) END AS logged_at,
         CASE WHEN m THEN f_s END AS src_file, CASE WHEN m THEN TRY_CAST(n_s AS INTEGER) END AS src_line,
         CASE WHEN m THEN l_s END AS level,
         CASE WHEN m THEN substr(line, strpos(line, ' - ') + 3) ELSE line END AS message
  FROM lp)"""

LOG_LEVEL_COUNTS_SQL = f"""WITH {LOG_PARSE_CTE_SQL}
SELECT dag_id, task_id, CAST(timezone('UTC', logged_at) AS DATE) AS day, level, count(*) AS n_lines
FROM parsed WHERE ok GROUP BY ALL"""

TOP_ERROR_MESSAGES_SQL = f"""WITH {LOG_PARSE_CTE_SQL},
c AS (SELECT message, count(*) AS n_lines FROM parsed WHERE ok AND level = 'ERROR' GROUP BY message)
SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, message) AS INTEGER) AS rank, message, n_lines
FROM c ORDER BY n_lines DESC, message LIMIT 20"""

TRACEBACK_EXCEPTIONS_SQL = """WITH n AS (
  SELECT log_path, line_no, line,
         lead(line) OVER (PARTITION BY log_path ORDER BY line_no) AS next_line
  FROM log_lines WHERE NOT starts_with(line, ' '))
SELECT log_path, line_no AS start_line_no,
       CASE WHEN next_line IS NULL THEN NULL
            WHEN strpos(next_line, ':') > 0 THEN substr(next_line, 1, strpos(next_line, ':') - 1)
            ELSE next_line END AS exception_type,
       next_line AS exception_line
FROM n WHERE line = 'Traceback (most recent call last):'"""

HEARTBEAT_GAPS_SQL = f"""WITH {LOG_PARSE_CTE_SQL},
o AS (SELECT log_path, logged_at,
             lag(logged_at) OVER (PARTITION BY log_path ORDER BY logged_at, line_no) AS prev_at
      FROM parsed WHERE ok)
SELECT log_path, prev_at AS gap_start, logged_at AS gap_end,
       (epoch_us(logged_at) - epoch_us(prev_at)) / 1e6 AS gap_s
FROM o WHERE prev_at IS NOT NULL AND epoch_us(logged_at) - epoch_us(prev_at) > 3600000000"""

LOG_FILE_INDEX_SQL = f"""WITH {LOG_PARSE_CTE_SQL}
SELECT log_path, count(*) AS n_lines, count(*) FILTER (WHERE NOT ok) AS n_unparsed,
       count(*) FILTER (WHERE ok AND level = 'ERROR') AS n_errors,
       min(logged_at) FILTER (WHERE ok) AS first_at, max(logged_at) FILTER (WHERE ok) AS last_at
FROM parsed GROUP BY log_path"""

FAILURE_REPORT_SQL = f"""WITH {LOG_PARSE_CTE_SQL},
tr AS (SELECT DISTINCT attempt_id, run_id, workflow_id, task_id, ended_at, ok FROM task_attempts
       WHERE ended_at IS NOT NULL),
f AS (SELECT r.workflow_id, r.ds, t.task_id, count(DISTINCT t.attempt_id) AS n_failed_tries,
             max(t.ended_at) AS last_failed_at
      FROM tr t JOIN dag_runs r ON r.run_id = t.run_id WHERE NOT t.ok GROUP BY ALL),
e AS (SELECT log_path, line_no, logged_at, message FROM parsed WHERE ok AND level = 'ERROR'),
fw AS (SELECT f.*, regexp_replace(w.dag_name, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') || '/' || f.task_id || '/'
                   || strftime(f.ds, '%Y-%m-%d') || 'T00:00:00+00:00/' AS prefix
       FROM f JOIN workflows w USING (workflow_id)),
j AS (SELECT fw.workflow_id, fw.ds, fw.task_id, e.message,
             row_number() OVER (PARTITION BY fw.workflow_id, fw.ds, fw.task_id
                                ORDER BY e.logged_at DESC, e.log_path DESC, e.line_no DESC) AS k
      FROM fw JOIN e ON starts_with(e.log_path, fw.prefix))
SELECT f.workflow_id, f.ds, f.task_id, f.n_failed_tries, f.last_failed_at, j.message AS last_error
FROM f LEFT JOIN j ON j.workflow_id = f.workflow_id AND j.ds = f.ds AND j.task_id = f.task_id AND j.k = 1"""

LOG_VOLUME_PER_TRY_SQL = f"""WITH {LOG_PARSE_CTE_SQL},
tr AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY attempt_id ORDER BY (ended_at IS NOT NULL) DESC, reported_at DESC) AS rn
  FROM (SELECT DISTINCT * FROM task_attempts)) WHERE rn = 1),
files AS (SELECT log_path, count(*) AS n_lines, count(*) FILTER (WHERE ok AND level = 'ERROR') AS n_errors
          FROM parsed GROUP BY log_path),
t AS (SELECT tr.attempt_id, tr.run_id, tr.task_id, tr.try_number, tr.ok,
             regexp_replace(w.dag_name, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') || '/' || tr.task_id || '/'
             || strftime(r.ds, '%Y-%m-%d') || 'T00:00:00+00:00/' || CAST(tr.try_number AS VARCHAR) || '.log' AS log_path
      FROM tr JOIN dag_runs r USING (run_id) JOIN workflows w ON w.workflow_id = r.workflow_id)
SELECT t.attempt_id, t.run_id, t.task_id, t.try_number, t.ok, coalesce(f.n_lines, 0) AS n_lines,
       coalesce(f.n_errors, 0) AS n_errors
FROM t LEFT JOIN files f USING (log_path)"""

TRACEBACK_HEADER = "Traceback (most recent call last):"
_KEY = "decimal(38,0)"

def parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return with_parsed(read_table(spark, root, "log_lines"), path_col=None).withColumns(
        {"dag_id": F.split_part(F.col("log_path"), F.lit("/"), F.lit(1)),
         "task_id": F.split_part(F.col("log_path"), F.lit("/"), F.lit(2))})


def log_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines per workflow, task, UTC day and level."""
    p = parsed_lines(spark, root).where(F.col("level").isNotNull())
    return (p.groupBy("dag_id", "task_id", F.to_date("logged_at").alias("day"), "level")
            .agg(F.count(F.lit(1)).alias("n_lines")))


def _error_lines(spark, root):
    return parsed_lines(spark, root).where(F.col("level") == F.lit(ERROR)).select("message")


def top_error_messages(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent error messages, ties by message in binary order, ranked from 1.

    The counts are one partially aggregated shuffle; the top ``k`` is a
    per-partition top-k merged once (no global sort); the ranks come from
    the ``k`` rows only.
    """
    counts = _error_lines(spark, root).groupBy("message").agg(F.count(F.lit(1)).alias("n_lines"))
    top = counts.orderBy(F.desc("n_lines"), F.asc("message")).limit(k)
    ranked = top.agg(F.sort_array(F.collect_list(F.struct((-F.col("n_lines")).alias("neg"), "message",
                                                          "n_lines"))).alias("top"))
    return ranked.select(F.posexplode("top").alias("pos", "t")).select(
        (F.col("pos") + 1).cast("int").alias("rank"), "t.message", "t.n_lines")


def top_error_messages_approx(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Error messages making up at least ``share`` of all error lines."""
    return heavy_hitters(_error_lines(spark, root), "message", share).withColumnRenamed(
        "approx_count", "approx_lines")


def traceback_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Every Python traceback in the logs with the exception line that ends it.

    A traceback's exception line is the next line, in line order, that does
    not begin with a space. So the lines that do not begin with a space are
    paired with their successors (chunked, so the never-ending task's huge
    file is spread over many tasks), and pairs starting at a traceback
    header are kept; a header with no successor ends its file.
    """
    lines = read_table(spark, root, "log_lines").where(~F.col("line").startswith(" "))
    pairs = consecutive_pairs(lines, ["log_path"], "line_no", ["line"])
    found = (pairs.where(F.col("prev_line") == F.lit(TRACEBACK_HEADER))
             .select("log_path", F.col("prev_line_no").alias("start_line_no"),
                     F.col("next_line").alias("exception_line")))
    last = lines.groupBy("log_path").agg(F.max(F.struct("line_no", "line")).alias("l"))
    unfinished = (last.where(F.col("l.line") == F.lit(TRACEBACK_HEADER))
                  .select("log_path", F.col("l.line_no").alias("start_line_no"),
                          F.lit(None).cast("string").alias("exception_line")))
    out = found.unionByName(unfinished)
    return out.select("log_path", "start_line_no",
                      F.substring_index("exception_line", ":", 1).alias("exception_type"), "exception_line")


def heartbeat_gaps(spark: SparkSession, root: str, max_gap_s: int = 3600) -> DataFrame:
    """Silences longer than ``max_gap_s`` between consecutive parsed lines of a log file.

    Lines are bucketed by ``max_gap_s`` of time: two lines in one bucket are
    less than ``max_gap_s`` apart, so every long silence runs from the last
    line of a bucket to the first line of the next non-empty one. Only one
    summary row per (file, bucket) reaches the window, however large the file,
    and the summary is a hash aggregate of one packed number per line.
    """
    p = parsed_lines(spark, root).where(F.col("logged_at").isNotNull())
    bucket = F.floor(F.unix_micros("logged_at") / F.lit(max_gap_s * 1_000_000))
    # (logged_at, line_no) packed into one decimal, so first and last line per bucket are plain
    # min and max on the hash-aggregate path.
    key = ((F.unix_micros("logged_at") + F.lit(1 << 55)).cast(_KEY) * F.lit(1 << 32).cast(_KEY)
           + F.col("line_no").cast(_KEY))
    summary = p.groupBy("log_path", bucket.alias("b")).agg(F.min(key).alias("first"), F.max(key).alias("last"))
    w = Window.partitionBy("log_path").orderBy("b")
    s = summary.select("log_path", F.lag("last").over(w).alias("prev"), "first")

    def at(k):
        return F.timestamp_micros(F.expr(f"{k} div {1 << 32}BD") - F.lit(1 << 55))

    gap = (F.unix_micros(at("first")) - F.unix_micros(at("prev"))) / F.lit(1e6)
    return (s.where(F.col("prev").isNotNull())
            .select("log_path", at("prev").alias("gap_start"), at("first").alias("gap_end"), gap.alias("gap_s"))
            .where(F.col("gap_s") > F.lit(float(max_gap_s))))


def log_file_index(spark: SparkSession, root: str) -> DataFrame:
    """One row per log file: lines, unparsed lines, errors and the logged time range."""
    p = parsed_lines(spark, root)
    return p.groupBy("log_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("level").isNull(), 1)).alias("n_unparsed"),
        F.count(F.when(F.col("level") == F.lit(ERROR), 1)).alias("n_errors"),
        F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"))


def failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Each failed task per workflow and date: failed tries, last failure time, last logged error."""
    from runledger.operators.attempts import latest_reports
    ensure_utc(spark)
    reports = read_table(spark, root, "task_attempts", ["attempt_id", "run_id", "workflow_id", "task_id", "ended_at",
                                                        "ok", "reported_at", "retries"])
    tries = latest_reports(reports.where(F.col("ended_at").isNotNull()))  # an end report always speaks for its try
    runs = read_table(spark, root, "dag_runs", ["run_id", "ds"])
    failed = (tries.where(~F.col("ok")).join(runs, "run_id")
              .groupBy("workflow_id", "ds", "task_id")
              .agg(F.count(F.lit(1)).alias("n_failed_tries"), F.max("ended_at").alias("last_failed_at")))
    wf = read_table(spark, root, "workflows", ["workflow_id", "dag_name"])
    failed = failed.join(wf, "workflow_id", "left").withColumn(
        "_dir", F.concat(trimmed(F.col("dag_name")), F.lit("/"), F.col("task_id"), F.lit("/"),
                         F.date_format("ds", "yyyy-MM-dd"), F.lit("T00:00:00+00:00")))
    errors = parsed_lines(spark, root).where(F.col("level") == F.lit(ERROR))
    per_dir = (errors.withColumn("_dir", F.regexp_extract("log_path", r"^([^/]*/[^/]*/[^/]*)/", 1))
               .groupBy("_dir").agg(F.max(F.struct("logged_at", "log_path", "line_no", "message")).alias("e")))
    out = failed.join(per_dir, "_dir", "left")
    return out.select("workflow_id", "ds", "task_id", "n_failed_tries", "last_failed_at",
                      F.col("e.message").alias("last_error"))


def log_volume_per_try(spark: SparkSession, root: str) -> DataFrame:
    """Log lines and error lines written by each task try, next to whether the try succeeded.

    A try's log file is ``<dag name trimmed>/<task>/<run date>T00:00:00+00:00/<try>.log``;
    lines are counted per file first (partially aggregated), so the join
    carries one row per file, however large the file.
    """
    from runledger.operators.attempts import latest_reports
    tries = latest_reports(read_table(spark, root, "task_attempts",
                                      ["attempt_id", "run_id", "task_id", "try_number", "ok", "ended_at",
                                       "reported_at", "retries"]))
    runs = read_table(spark, root, "dag_runs", ["run_id", "workflow_id", "ds"])
    wf = read_table(spark, root, "workflows", ["workflow_id", "dag_name"])
    t = tries.join(runs, "run_id").join(wf, "workflow_id").withColumn(
        "log_path", F.concat(trimmed(F.col("dag_name")), F.lit("/"), F.col("task_id"), F.lit("/"),
                             F.date_format("ds", "yyyy-MM-dd"), F.lit("T00:00:00+00:00/"),
                             F.col("try_number").cast("string"), F.lit(".log")))
    files = parsed_lines(spark, root).groupBy("log_path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(F.col("level") == F.lit(ERROR), 1)).alias("n_errors"))
    out = t.join(files, "log_path", "left")
    return out.select("attempt_id", "run_id", "task_id", "try_number", "ok",
                      F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("n_errors", F.lit(0)).alias("n_errors"))


JOBS = ["log_volume_per_try", "log_level_counts", "top_error_messages", "top_error_messages_approx", "traceback_exceptions",
        "heartbeat_gaps", "log_file_index", "failure_report"]
