"""CSV and JSON files: feature splits, reports, manifests and metrics records.

CSV is written with a header, no index column, NULL as an empty field and
quoting where a value holds a separator or quote; timestamps keep
microseconds and their UTC offset so a read with the declared schema gives
back the same rows. Data files stay partitioned; only small reports are
written as a single file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An empty string is written as a quoted empty field. On read the parser turns a quoted empty
# field into a marker (an unquoted one stays NULL), and the marker becomes "" again.
EMPTY_MARK = "\u0000empty\u0000"
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": EMPTY_MARK, "multiLine": "true"}
# Text may hold line breaks, so a file is read by one task; this bounds its size.
ROWS_PER_FILE = 1_000_000


def _text_safe(df: DataFrame) -> DataFrame:
    """Nested columns (arrays, maps, structs) as their text form; CSV holds only scalars."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite",
              partition_by: str | None = None) -> None:
    """Header CSV; ``single_file`` for small reports, ``partition_by`` for one folder per value."""
    out = _text_safe(df)
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode(mode).options(**WRITE_OPTIONS).option("maxRecordsPerFile", 0 if single_file else ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    df = spark.read.schema(schema).options(**READ_OPTIONS).option("mode", "FAILFAST").csv(path)
    return df.select(*[
        F.when(F.col(f.name) == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def write_json(df: DataFrame, path: str, mode: str = "overwrite", partition_by: str | None = None) -> None:
    """A small record set as JSON lines: one file, or one folder per ``partition_by`` value."""
    writer = df.coalesce(1).write.mode(mode).option("timestampFormat", TIMESTAMP_FORMAT)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    return spark.read.schema(schema).option("multiLine", str(multiline).lower()) \
        .option("timestampFormat", TIMESTAMP_FORMAT).option("mode", "FAILFAST").json(path)
