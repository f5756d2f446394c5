"""Access to the source tables of a data folder, one parquet table each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from legwise.session import join_path

LEG_LINES = "leg_file_lines"
REGISTRY_LINES = "registry_lines"
OPERATION_CODES = "operation_codes"
AGENT_REQUESTS = "agent_requests"
AGENT_ANSWERS = "agent_answers"
AGENT_RESULT_ROWS = "agent_result_rows"
SERVICE_KEYS = "service_keys"

# Declared schemas: the jobs never infer types from the data.
SCHEMAS = {
    LEG_LINES: "source_file string, line_no bigint, line string",
    REGISTRY_LINES: "source_file string, line_no bigint, line_bytes binary",
    OPERATION_CODES: "domain string, code string, description string, catalogued boolean",
    AGENT_REQUESTS: (
        "request_id bigint, received_at timestamp_ntz, session_id string, question string, "
        "generated_sql string, error_text string"
    ),
    AGENT_ANSWERS: "request_id bigint, answer_template string, column_names array<string>",
    AGENT_RESULT_ROWS: (
        "request_id bigint, row_no bigint, cells array<struct<flag: boolean, whole: bigint, real: double, text: string>>"
    ),
    SERVICE_KEYS: "key_name string, key_value string",
}


def table_path(source_dir: str, name: str) -> str:
    return join_path(source_dir, f"{name}.parquet")


def tables_state(spark: SparkSession, source_dir: str) -> tuple:
    """What tells whether source tables have changed: for each one its time of
    change, number of files and bytes, as the file system lists them."""
    jvm, conf, found = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration(), []
    for name in SCHEMAS:
        path = jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            size = fs.getContentSummary(path)
            found.append((name, fs.getFileStatus(path).getModificationTime(), size.getFileCount(), size.getLength()))
    return tuple(found)


# Tables whose rows are parsed with per-row text work; spread them over the
# cluster when the files arrive in fewer splits than there are cores.
PARSED_TABLES = (LEG_LINES, AGENT_REQUESTS)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table; columns are selected in declared order."""
    df = spark.read.parquet(table_path(source_dir, name))
    if name in SCHEMAS:
        df = df.select(*StructType.fromDDL(SCHEMAS[name]).names)
    if name in PARSED_TABLES:
        df = spread(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the input has fewer
    splits than cores (e.g. one large row group or unsplittable files). With
    many splits, as on a large input, the input partitioning is kept and no
    shuffle is added."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local context (remote clients) keep the input as read.
        return df
    if splits < cores:
        return df.repartition(cores)
    return df
