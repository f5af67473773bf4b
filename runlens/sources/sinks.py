"""Write tables as Parquet and reports as CSV. Each write creates or overwrites its target folder."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runlens.sources.storage import Location

# Spreadsheet-compatible options. Spark's defaults would trim spaces and escape quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}
# Multiline CSV files are not splittable, so the file size determines the size of the read task.
_CSV_ROWS_PER_FILE = 2_000_000


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Write ``rows`` as Parquet and return the stored table."""
    writer = rows.write.option(
        "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static"
    )
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_marked(
    rows: DataFrame, path: str, rows_per_file: int = 0, partition_by: str | None = None
) -> None:
    """Write ``rows`` as Parquet with a ``_SUCCESS`` marker, even if the cluster disables markers."""
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        "maxRecordsPerFile": rows_per_file,
    }
    writer = rows.write.options(**options, partitionOverwriteMode="static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)


def append_batch(rows: DataFrame, path: str, batch: int) -> DataFrame:
    """Append a batch partition to a table and return its stored rows. Reusing a batch id overwrites that partition."""
    return write_table(rows, f"{path}/batch={batch}")


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read an append-only table, or return an empty DataFrame if it does not exist yet."""
    if not Location(spark, path).exists():
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, so it needs no Python worker and its size is known."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_csv(rows: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write ``rows`` as CSV files with a header, quoting only the fields that need it.

    Nulls and empty strings both become empty fields. With ``order_by``, rows are globally sorted by those
    columns when the files are read in name order. Strings sort by code point.
    """
    sorted_rows = rows.orderBy(*order_by) if order_by else rows
    options = {
        **_CSV_OPTIONS,
        "emptyValue": "",
        "maxRecordsPerFile": _CSV_ROWS_PER_FILE,
    }
    sorted_rows.write.options(**options).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``, failing on any record that does not match ``schema``."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
