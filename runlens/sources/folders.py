"""Read folders of small files into a DataFrame, one row per file.

Spark's built-in file sources are unsuitable: they skip empty files and names that start with ``_`` or ``.``,
which must be accounted for, and they hold the whole listing in one process. Here tasks list the folders,
and the paths are shuffled before the files are opened, so even a single large folder is read by all executors.

File content is read by a UDF on the path, so Catalyst skips files excluded by a downstream path filter
and opens no files for a job that only needs names.
"""

import os
import re
from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.schema import RUN_SUFFIX
from runlens.sources.sinks import create_small_dataframe
from runlens.sources.workspace import repartition_across_cores

_LISTING_SCHEMA = "file_path string, landed_at timestamp"
_FILES_PER_BATCH = 256
_NAMES_PER_BATCH = 10_000


def scan_tree(
    spark: SparkSession,
    root: str,
    suffix: str = RUN_SUFFIX,
    known: DataFrame | None = None,
) -> DataFrame:
    """Read the files ending in ``suffix`` from the immediate subfolders of ``root``, without recursing.

    Returns the columns of the ``run_files`` table. ``file_path`` is relative to ``root``, ``landed_at``
    is the modification time, and ``profile_id`` is the numeric suffix of the folder name, if any.
    Files whose path is in ``known`` are skipped without being opened.
    """
    filesystem, base_path = _open_file_system(root)
    list_entries = _make_batch_lister(filesystem)

    def list_folders(batches):
        for entries in (
            entries for _ in batches for entries in list_entries(base_path)
        ):
            names = [
                entry.base_name
                for entry in entries
                if entry.type == fs.FileType.Directory
            ]
            yield pa.record_batch({"folder": pa.array(names, pa.string())})

    folders = spark.range(1, numPartitions=1).mapInArrow(list_folders, "folder string")
    return _read_file_contents(
        exclude_known_paths(
            _list_folder_files(folders, filesystem, base_path, suffix), known
        ),
        filesystem,
        base_path,
    )


def scan_folder(
    spark: SparkSession, folder: str, suffix: str = RUN_SUFFIX
) -> DataFrame:
    """Read one player's history folder, as ``scan_tree`` would if it were the only one in its parent."""
    filesystem, path = _open_file_system(folder)
    base_path, _, name = path.rpartition("/")
    return _read_file_contents(
        _list_folder_files(
            create_small_dataframe(spark, [(name,)], "folder string"),
            filesystem,
            base_path,
            suffix,
        ),
        filesystem,
        base_path,
    )


def exclude_known_paths(files: DataFrame, known: DataFrame | None) -> DataFrame:
    """Return the files whose ``file_path`` is not in ``known``."""
    return (
        files
        if known is None
        else files.join(known.select("file_path"), "file_path", "left_anti")
    )


def _open_file_system(location: str) -> tuple[fs.FileSystem, str]:
    if not re.match(r"[a-z][a-z0-9]+:/", location):
        return fs.LocalFileSystem(), os.path.abspath(location)
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))
    return filesystem, path.rstrip("/")


def _make_batch_lister(
    filesystem: fs.FileSystem,
) -> Callable[[str], Iterator[list[fs.FileInfo]]]:
    """Return a function that lists a folder in batches of bounded size.

    Local and mounted folders are listed lazily. For other stores, PyArrow fetches the whole listing at once.
    """

    def list_entries(folder: str) -> Iterator[list[fs.FileInfo]]:
        if isinstance(filesystem, fs.LocalFileSystem):
            with os.scandir(folder) as entries:
                for chunk in batched(entries, _NAMES_PER_BATCH):
                    yield filesystem.get_file_info([entry.path for entry in chunk])
        else:
            yield from map(
                list,
                batched(
                    filesystem.get_file_info(fs.FileSelector(folder)), _NAMES_PER_BATCH
                ),
            )

    return list_entries


def _list_folder_files(
    folders: DataFrame, filesystem: fs.FileSystem, base_path: str, suffix: str
) -> DataFrame:
    list_entries = _make_batch_lister(filesystem)

    def list_files(batches):
        for folder in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            for entries in list_entries(f"{base_path}/{folder}"):
                matching_files = [
                    entry
                    for entry in entries
                    if entry.is_file and entry.base_name.endswith(suffix)
                ]
                paths = pa.array(
                    [f"{folder}/{entry.base_name}" for entry in matching_files],
                    pa.string(),
                )
                mtimes = pa.array(
                    [entry.mtime for entry in matching_files], pa.timestamp("us", "UTC")
                )
                yield pa.record_batch({"file_path": paths, "landed_at": mtimes})

    return repartition_across_cores(folders, "folder").mapInArrow(
        list_files, _LISTING_SCHEMA
    )


def _read_file_contents(
    listing: DataFrame, filesystem: fs.FileSystem, base_path: str
) -> DataFrame:
    def read_bytes(file_path):
        with filesystem.open_input_stream(
            f"{base_path}/{file_path}", compression=None
        ) as stream:
            return stream.read()

    @F.arrow_udf("binary")
    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for file_paths in batches:
            for chunk in batched(file_paths.to_pylist(), _FILES_PER_BATCH):
                yield pa.array(map(read_bytes, chunk), pa.binary())

    profile_id = F.expr("try_cast(regexp_extract(file_path, '([0-9]+)/') AS bigint)")
    return repartition_across_cores(listing, "file_path").select(
        "file_path",
        profile_id.alias("profile_id"),
        "landed_at",
        read_contents("file_path").alias("raw_bytes"),
    )
