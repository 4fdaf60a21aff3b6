"""Readers of the stored tables and lookups.

All readers take the folder holding the tables as an argument; a table ``name`` is read from
``{base}/{name}.parquet``. Column lists are explicit so scans read only what a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUEST_COLUMNS = ("case_number", "created_date", "closed_date", "neighborhood", "department",
                   "division", "case_type", "category", "latitude", "longitude")

REQUEST_SCHEMA = (
    "case_number string, created_date timestamp_ntz, closed_date timestamp_ntz, "
    "neighborhood string, department string, division string, case_type string, "
    "category string, latitude double, longitude double"
)

def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def table_signature(spark: SparkSession, base: str, name: str) -> tuple:
    """Path, sizes and modification times of a table's files: changes whenever the table does."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_path(base, name))
    fs = path.getFileSystem(conf)
    it = fs.listFiles(path, True)
    parts = []
    while it.hasNext():
        st = it.next()
        parts.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return (table_path(base, name), tuple(sorted(parts)))


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_requests(spark: SparkSession, base: str) -> DataFrame:
    """The stored request table in its declared column order and types."""
    df = read_table(spark, base, "service_requests")
    return df.select(*[F.col(c).cast(t) for c, t in _typed(REQUEST_SCHEMA)])


def read_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "request_lines")


def read_categories(spark: SparkSession, base: str) -> DataFrame:
    """Case type to category; repeated rows are copies, so one row per key is kept."""
    return read_table(spark, base, "case_categories").select("case_type", "category").distinct()


def read_aliases(spark: SparkSession, base: str) -> DataFrame:
    return (read_table(spark, base, "label_aliases")
            .select("dimension", "old_value", "new_value").distinct())


def read_denied(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "denied_labels").select("dimension", "value").distinct()


def read_csv(spark: SparkSession, path: str, schema: str = REQUEST_SCHEMA,
             header: bool = True) -> DataFrame:
    """A comma-separated export with a header, read with a declared schema (no inference);
    values that do not parse become null."""
    return (spark.read.option("header", header).option("mode", "PERMISSIVE")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS][.SSS]")
            .schema(schema).csv(path))


def _typed(schema: str) -> list[tuple[str, str]]:
    out = []
    for part in schema.split(","):
        name, typ = part.strip().split(" ", 1)
        out.append((name, typ))
    return out
