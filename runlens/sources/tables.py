"""Read job inputs.

A data folder holds Parquet tables named ``<table>.parquet``: ``run_files`` (raw files, byte for byte),
``run_logs`` (the archive of typed runs), ``run_uploads`` (changes to the archive) and ``profiles``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runlens import schema
from runlens.schema import RUN_SUFFIX
from runlens.sources.folders import scan_folder, scan_tree, exclude_known_paths
from runlens.sources.storage import Location

type FileSource = str | DataFrame

# Spark's default minimum file split size.
_SMALLEST_SPLIT = 4 * 1024 * 1024


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in a data folder."""
    return f"{folder}/{name}.parquet"


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table ``name`` exists in ``folder``."""
    return Location(spark, table_path(folder, name)).exists()


def read_files(
    spark: SparkSession, source: FileSource, suffix: str = RUN_SUFFIX
) -> DataFrame:
    """Return raw files with the columns of ``run_files``.

    ``source`` is a data folder, a tree with one folder per player, a single history folder without
    subfolders, or a DataFrame that already has those columns. When scanning raw folders, only the files that
    end in ``suffix`` are opened.
    """
    if isinstance(source, DataFrame):
        return source
    if (
        has_table(spark, source, "run_files")
        or Location(spark, source).require().has_subfolder()
    ):
        return read_tree(spark, source, suffix)
    return scan_folder(spark, source, suffix)


def read_tree(
    spark: SparkSession,
    source: str,
    suffix: str = RUN_SUFFIX,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return the files of a folder tree, or of a data folder's ``run_files`` table, excluding the ``known`` paths."""
    if has_table(spark, source, "run_files"):
        return exclude_known_paths(
            read_table(
                spark, source, "run_files", schema.RUN_FILES, spread_by="file_path"
            ),
            known,
        )
    return scan_tree(spark, source, suffix, known)


def read_archive(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """Return ``run_id`` and the given dotted fields of the archived runs, or all fields if none is given."""
    read_schema = (
        schema.prune_schema(schema.RUN_LOGS, ("run_id", *fields))
        if fields
        else schema.RUN_LOGS
    )
    return read_table(spark, folder, "run_logs", read_schema, spread_by="run_id")


def read_uploads(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """Return the uploads with the given dotted fields of their run payloads."""
    return read_table(spark, folder, "run_uploads", upload_schema(*fields))


def upload_schema(*fields: str) -> StructType:
    """Return the upload schema, pruned to its metadata columns and the given dotted run fields."""
    return schema.prune_schema(
        schema.RUN_UPLOADS, ("upload_id", "received_at", "is_delete", "run_id", *fields)
    )


def read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the player profiles that own the history folders."""
    return read_table(spark, folder, "profiles", schema.PROFILES)


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    read_schema: StructType | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Read a table from a data folder.

    Runs compress more than tenfold, so a table with few input partitions can still be expensive to process.
    The table is repartitioned by the unique column ``spread_by`` only in that case.
    """
    path = table_path(folder, name)
    location = Location(spark, path).require()
    rows = (spark.read.schema(read_schema) if read_schema else spark.read).parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, spread_by)
        if spread_by and _is_underpartitioned(rows, location, num_cores)
        else rows
    )


def _is_underpartitioned(rows: DataFrame, location: Location, num_cores: int) -> bool:
    file_sizes = location.file_sizes(at_most=num_cores)
    if len(file_sizes) == num_cores:
        return False
    if sum(file_sizes) < num_cores * _SMALLEST_SPLIT:
        return True
    # A large file with a single row group is still read by one task. Counting non-empty partitions reads no columns.
    return 2 * rows.selectExpr("spark_partition_id()").distinct().count() <= num_cores
