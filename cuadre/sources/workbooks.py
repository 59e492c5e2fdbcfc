"""Distributed workbook reader: executors parse the delivered files into a DataFrame.

Files arrive in a *drop folder*. Each load has a subfolder named after its UTC timestamp, such as
``carga=20260903T065135Z``. For files outside such a subfolder, the load time defaults to now.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timezone
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    to_timestamp,
    try_url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructType

from cuadre import files, schemas
from cuadre.session import create_literal_table
from cuadre.sources import xlsx

# Pickle these modules by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_LOAD_FOLDER_PREFIX = "carga="
_LOAD_TIME_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]X"
_ROWS_PER_BATCH = 5_000

# Characters that are unsafe in a path or would cause a file to be treated as hidden.
_UNSAFE_NAME_PATTERN = re.compile(r"[%/:\\\x00-\x1f]|^[_.]|_$")

# Matches a superset of the relative paths that Spark's file listing skips as hidden or incomplete.
_HIDDEN_PATH_PATTERN = r"/[_.]|\._COPYING_(/|$)"


def read_drop_folder(
    spark: SparkSession,
    folder: str,
    loaded_at: datetime | None = None,
    in_progress: str | None = None,
) -> DataFrame:
    """Read one row per delivered file: ``archivo``, ``cargado_en`` and the binary ``contenido``.

    All files are included regardless of name or size, except those whose relative path contains a
    match for the ``in_progress`` regex. ``loaded_at`` is the load time of files outside a load
    subfolder.
    """
    files.require_exists(spark, folder, "workbook folder")
    skipped_paths = list_skipped_files(spark, folder, in_progress)
    scan_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    files_df = scanned_files(scan_df, folder, in_progress)
    if skipped_paths:
        paths_df = create_literal_table(
            spark,
            [(path,) for path in skipped_paths],
            StructType([scan_df.schema["path"]]),
        )
        files_df = files_df.union(fetch_files(paths_df))
    return to_deliveries(files_df, folder, loaded_at or datetime.now().astimezone())


def list_skipped_files(
    spark: SparkSession, folder: str, in_progress: str | None
) -> list[str]:
    """List the delivered files that ``scanned_files`` skips because they are empty or hidden."""
    prefix_len = len(_get_base_path(spark, folder))
    return [
        path
        for path, size in files.sizes(spark, folder).items()
        if (not size or re.search(_HIDDEN_PATH_PATTERN, path[prefix_len:]))
        and not (in_progress and re.search(in_progress, path[prefix_len:]))
    ]


def scanned_files(
    scan_df: DataFrame, folder: str, in_progress: str | None
) -> DataFrame:
    """Select ``path`` and ``content`` for the files that a ``binaryFile`` source reliably lists."""
    rel_path = substr(
        "path", lit(len(_get_base_path(scan_df.sparkSession, folder)) + 1)
    )
    for pattern in filter(None, (_HIDDEN_PATH_PATTERN, in_progress)):
        scan_df = scan_df.where(~rel_path.rlike(pattern))
    return scan_df.select("path", "content")


def fetch_files(paths_df: DataFrame) -> DataFrame:
    """Read each ``path`` on the executors and add its bytes as ``content``."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, fs_path = _resolve_arrow_path(path)
            with fs.open_input_stream(fs_path, compression=None) as file:
                yield pa.record_batch({"path": [path], "content": [file.read()]})

    return paths_df.mapInArrow(fetch, "path string, content binary")


def to_deliveries(
    files_df: DataFrame, folder: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Derive the file name and load time for rows of ``path`` and ``content``.

    In a stream, the default load time is the micro-batch timestamp. Names are percent-decoded and
    keep all subfolders except the load subfolder, so files with the same basename stay distinct.
    """
    rel_path = substr(
        "path", lit(len(_get_base_path(files_df.sparkSession, folder)) + 2)
    )
    encoded_name = regexp_replace(rel_path, f"(?<![^/]){_LOAD_FOLDER_PREFIX}[^/]+/", "")
    decoded_name = try_url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    load_time_str = regexp_extract("path", f".*/{_LOAD_FOLDER_PREFIX}([^/]+)/", 1)
    default_load_time = current_timestamp() if loaded_at is None else lit(loaded_at)
    return files_df.select(
        coalesce(decoded_name, encoded_name).alias("archivo"),
        when(load_time_str == "", default_load_time)
        .otherwise(to_timestamp(load_time_str, _LOAD_TIME_FORMAT))
        .alias("cargado_en"),
        col("content").alias("contenido"),
    )


def write_drop_folder(deliveries: DataFrame, folder: str) -> None:
    """Restore archived deliveries as files. Writes run on the executors and are idempotent."""
    files.make_folder(deliveries.sparkSession, folder)
    root = files.qualify_path(deliveries.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = _resolve_arrow_path(root)
        for batch in batches:
            for name, loaded_at, content in _iter_deliveries(batch):
                load_dir = (
                    f"{base_path}/{_LOAD_FOLDER_PREFIX}{loaded_at:%Y%m%dT%H%M%S.%fZ}"
                )
                encoded_name = _UNSAFE_NAME_PATTERN.sub(
                    lambda match: f"%{ord(match[0]):02X}", name
                )
                fs.create_dir(load_dir)
                with fs.open_output_stream(
                    f"{load_dir}/{encoded_name}", compression=None
                ) as file:
                    file.write(content or b"")
        yield from ()

    write_df = deliveries.select(*schemas.WORKBOOKS.names).mapInArrow(
        write, "archivo string"
    )
    write_df.write.format("noop").mode("append").save()


def decode_workbooks(
    deliveries: DataFrame, columns: Sequence[str] = schemas.EXPORT_COLUMNS
) -> DataFrame:
    """Parse every delivered file without validation. A corrupt file does not fail the job.

    Returns ``archivo``, ``cargado_en``, ``fila``, ``headers`` and the export ``columns``. Data rows
    have their sheet row number in ``fila``. Each file also produces one *summary row*, with a null
    ``fila`` and its header values in ``headers``. A file that cannot be fully read produces only a
    summary row, with null ``headers``. Columns are matched by exact header: a duplicate header
    resolves to the leftmost column, and a missing header yields nulls.
    """
    header_by_column = dict(
        zip(schemas.EXPORT_COLUMNS, schemas.EXPORT_HEADERS, strict=True)
    )
    column_specs = [
        (
            header_by_column[name],
            xlsx.as_amount if name in schemas.AMOUNT_COLUMNS else xlsx.as_text,
        )
        for name in columns
    ]
    schema = StructType(
        [schemas.EXPORT_ROWS[name] for name in (*schemas.FILE_KEY, "fila")]
        + schemas.fields(headers=ArrayType(StringType()))
        + [schemas.EXPORT[name] for name in columns]
    )
    arrow_schema = to_arrow_schema(schema)

    def to_batches(
        name: str, loaded_at: datetime, records: Iterator[tuple]
    ) -> Iterator[pa.RecordBatch]:
        while chunk := [
            (name, loaded_at, *record) for record in islice(records, _ROWS_PER_BATCH)
        ]:
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, loaded_at, content in chain.from_iterable(
            map(_iter_deliveries, batches)
        ):
            # Buffer the sheet until it parses completely; the .xlsx format limits its size.
            try:
                sheet = list(
                    to_batches(
                        name, loaded_at, _iter_sheet_records(content, column_specs)
                    )
                )
            except xlsx.READ_ERRORS:
                sheet = to_batches(
                    name, loaded_at, iter([(None,) * (2 + len(column_specs))])
                )
            yield from sheet

    return _repartition_for_decoding(
        deliveries.select(*schemas.WORKBOOKS.names)
    ).mapInArrow(decode, schema)


def read_workbooks(
    spark: SparkSession,
    folder: str,
    loaded_at: datetime | None = None,
    in_progress: str | None = None,
) -> DataFrame:
    """Decode all workbooks in a drop folder. See ``decode_workbooks`` for the output schema."""
    return decode_workbooks(read_drop_folder(spark, folder, loaded_at, in_progress))


def filter_data_rows(decoded_df: DataFrame) -> DataFrame:
    """Drop the summary rows and ``headers`` column from decoded workbooks."""
    return decoded_df.where("fila IS NOT NULL").drop("headers")


def _get_base_path(spark: SparkSession, folder: str) -> str:
    """Return the base path for relative file names. ``folder`` may also be a single workbook."""
    root = files.qualify_path(spark, folder).rstrip("/")
    return root.rpartition("/")[0] if files.is_file(spark, folder) else root


def _resolve_arrow_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow filesystem and path, mapping s3a to s3."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe="/:@")
    )


def _iter_deliveries(batch: pa.RecordBatch) -> Iterator[tuple[str, datetime, bytes]]:
    for name, loaded_at, content in zip(*batch.columns, strict=True):
        yield name.as_py(), loaded_at.as_py().astimezone(timezone.utc), content.as_py()


def _iter_sheet_records(
    content: bytes, column_specs: Sequence[tuple[str, Callable]]
) -> Iterator[tuple]:
    """Yield a file's data rows followed by its summary row, as ``(fila, headers, *values)``."""
    headers: dict[int, str] = {}
    parsers: list[tuple[int | None, Callable]] = []
    for row_number, cells in xlsx.iter_first_sheet_rows(content):
        if row_number == 1:
            headers = {column: xlsx.as_text(cells[column]) for column in sorted(cells)}
            column_by_header = {
                header: column for column, header in reversed(headers.items())
            }
            parsers = [
                (column_by_header.get(header), parse) for header, parse in column_specs
            ]
        elif not headers.keys().isdisjoint(cells):
            yield row_number, None, *(
                parse(cells.get(column)) for column, parse in parsers
            )
    yield None, list(headers.values()), *(None for _ in column_specs)


def _repartition_for_decoding(deliveries: DataFrame) -> DataFrame:
    """Repartition if the scan underuses the cores, since decoding costs far more than scanning."""
    parallelism = deliveries.sparkSession.sparkContext.defaultParallelism
    if 2 * deliveries.rdd.getNumPartitions() > parallelism:
        return deliveries
    return deliveries.repartition(parallelism, *schemas.FILE_KEY)
