"""Declared schemas of the run-history tables and a checked reader.

Every job reads its inputs through :func:`read_table`: the declared schema is
applied at the scan (no inference over the data), the columns the job needs
must be present in the files, and Catalyst prunes the scan to the columns the
job actually uses and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampType()
STR = T.StringType()
BIG = T.LongType()
INT = T.IntegerType()
BOOL = T.BooleanType()
DATE = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "workflows": _schema(
        ("workflow_id", BIG), ("dag_name", STR), ("owner", STR), ("start_date", DATE),
        ("every_days", INT), ("end_date", DATE), ("catchup", BOOL), ("default_retries", INT),
        ("retry_delay_s", INT), ("params", STR), ("is_paused", BOOL)),
    "task_edges": _schema(("workflow_id", BIG), ("upstream_task", STR), ("downstream_task", STR)),
    "dag_runs": _schema(
        ("run_id", BIG), ("workflow_id", BIG), ("ds", DATE), ("run_type", STR), ("state", STR),
        ("started_at", TS), ("ended_at", TS), ("conf", STR)),
    "task_attempts": _schema(
        ("attempt_id", BIG), ("run_id", BIG), ("workflow_id", BIG), ("task_id", STR),
        ("try_number", INT), ("hostname", STR), ("operator", STR), ("retries", INT),
        ("started_at", TS), ("ended_at", TS), ("ok", BOOL), ("reported_at", TS)),
    "task_results": _schema(
        ("run_id", BIG), ("task_id", STR), ("result_key", STR), ("value_json", STR), ("written_at", TS)),
    "log_lines": _schema(("log_path", STR), ("line_no", INT), ("line", STR)),
    "script_files": _schema(("file_id", BIG), ("path", STR), ("content", STR), ("modified_at", TS)),
    "clusters": _schema(
        ("job_flow_id", STR), ("run_id", BIG), ("created_at", TS), ("terminated_at", TS),
        ("region", STR), ("subnet_override", STR), ("subnet_index", INT), ("instance_count", INT),
        ("master_type", STR), ("release_label", STR), ("bootstrap_script", STR),
        ("yum_packages", T.ArrayType(STR)),
        ("pinned", T.ArrayType(T.StructType([T.StructField("name", STR), T.StructField("version", STR)]))),
        ("unpinned", T.ArrayType(STR))),
    "cluster_steps": _schema(
        ("step_id", STR), ("job_flow_id", STR), ("run_id", BIG), ("step_no", INT), ("name", STR),
        ("action_on_failure", STR), ("args", T.ArrayType(STR)), ("submitted_at", TS)),
    "step_polls": _schema(
        ("obs_id", BIG), ("polled_at", TS), ("job_flow_id", STR), ("step_id", STR),
        ("client_error", BOOL), ("http_status", INT), ("state", STR), ("error_message", STR),
        ("received_at", TS)),
    "uploads": _schema(
        ("upload_id", BIG), ("run_id", BIG), ("task_id", STR), ("bucket", STR),
        ("keys", T.ArrayType(STR)), ("local_files", T.ArrayType(STR)), ("file_type", STR),
        ("replace", BOOL), ("requested_at", TS)),
    "subnets": _schema(
        ("subnet_id", STR), ("region", STR), ("listed_pos", INT), ("vpc_id", STR), ("cidr", STR),
        ("available_ips", INT)),
}


class MissingColumnsError(ValueError):
    """Raised when a table's files lack columns its declared schema requires."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    The files are listed once, by the returned DataFrame's own file index;
    the footer of one file is then checked for the declared columns (or just
    ``columns`` when given), so a missing column fails the job instead of
    reading as nulls.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")  # every job computes days and intervals in UTC
    schema = SCHEMAS[name]
    path = table_path(root, name)
    need = list(columns) if columns else schema.fieldNames()
    df = spark.read.schema(schema).parquet(path)
    files = df._jdf.inputFiles()  # the scan's own listing, left on the JVM side: only one name crosses over
    if len(files) > 0:
        on_disk = spark.read.parquet(files[0]).columns
        missing = [c for c in need if c not in on_disk]
        if missing:
            raise MissingColumnsError(f"{path} lacks columns {missing}")
    return df.select(*need) if columns else df
