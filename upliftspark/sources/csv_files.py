"""Read CSV files of any size, optionally compressed, without loading a whole file into memory.

An initial line scan extracts each file's header and checks that every line is a well-formed record.
Files that pass use Spark's CSV reader, which splits them across tasks without a shuffle. Only files
with multiline fields or malformed quoting have their lines regrouped into records. The read path
depends on a file's content, never its size, and both paths produce the same records.
"""

from __future__ import annotations

import logging
import posixpath
import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.functions import broadcast

from upliftspark.errors import InputError
from upliftspark.functions import csv_text
from upliftspark.functions.sql import aggregate, array, project, with_columns
from upliftspark.runtime import collect_bounded, create_small_dataframe, union_all
from upliftspark.sources import files
from upliftspark.sources.csv_lines import Regrouping
from upliftspark.sources.csv_records import with_header_layout

logger = logging.getLogger(__name__)

UNCOMPRESSED_SUFFIXES = ("", ".csv", ".txt")

# This option makes the line reader skip oversized lines instead of buffering them.
LINE_LIMIT_OPTION = "mapreduce.input.linerecordreader.line.maxlength"
MAX_LINE_LIMIT = 2**31 - 1

# Override session settings that would silently drop the records of corrupt or missing files.
STRICT_OPTIONS = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}
FAILED_FILE_PATTERN = re.compile(r"FAILED_READ_FILE.*? reading file (\S+)\.\s")


class CsvFile(NamedTuple):
    """A CSV file. ``uri`` is its ``_metadata.file_path`` and ``file_name`` identifies its input."""

    file_id: int
    path: str
    uri: str
    file_name: str
    size: int

    @property
    def may_be_compressed(self) -> bool:
        return posixpath.splitext(self.path)[1].lower() not in UNCOMPRESSED_SUFFIXES


def split_files(
    spark: SparkSession, listed: Sequence[CsvFile], max_record_bytes: int
) -> DataFrame:
    """Return one row per CSV record, including headers, in the same format as ``split_deliveries``.

    Raises ``InputError`` if a record exceeds ``max_record_bytes`` (checked before its lines are
    assembled) or if a file cannot be fully read, such as a truncated archive.
    """
    files_by_id = {file.file_id: file for file in listed}
    line_limit = min(2 * max_record_bytes, MAX_LINE_LIMIT)

    def validate_record_sizes(file_stats: Sequence[Row]) -> None:
        for stats in file_stats:
            if stats.longest > max_record_bytes:
                size = (
                    f"{stats.longest:,}"
                    if stats.longest < line_limit
                    else f"{line_limit:,}+"
                )
                raise InputError(
                    f"{files_by_id[stats.file_id].path} has a record of {size} bytes."
                    f" Look for a stray quote, or raise max_record_bytes from {max_record_bytes:,}"
                )

    profiles = _scan(spark, listed, max_record_bytes, line_limit) if listed else []
    validate_record_sizes(profiles)
    headers = {}
    plain_files_by_width = defaultdict(list)
    files_to_regroup = []
    for profile in profiles:
        headers[profile.file_id] = profile.header
        (
            plain_files_by_width[profile.width]
            if profile.is_plain
            else files_to_regroup
        ).append(files_by_id[profile.file_id])

    record_dfs = [
        _read_plain_records(spark, file_group, width)
        for width, file_group in plain_files_by_width.items()
    ]
    if files_to_regroup:
        logger.info(
            "Regrouping the lines of %d of %d CSV files",
            len(files_to_regroup),
            len(listed),
        )
        regrouping = Regrouping.plan(_read_lines(spark, files_to_regroup))
        validate_record_sizes(
            collect_bounded(regrouping.longest_records(), "The list of files")
        )
        first_records_df, data_records_df = regrouping.records()
        headers.update(collect_bounded(first_records_df, "The list of files"))
        record_dfs.append(
            with_columns(
                data_records_df, fields=csv_text.fields_of("record"), is_header="FALSE"
            )
        )

    file_headers = (
        (file_id, files_by_id[file_id].file_name, header)
        for file_id, header in headers.items()
    )
    file_headers = create_small_dataframe(
        spark, file_headers, "file_id bigint, file_name string, header string"
    )
    header_records_df = project(
        file_headers.filter("header != ''"),
        "file_id",
        record="header",
        fields=csv_text.fields_of("header"),
        is_header="TRUE",
    )
    return union_all([header_records_df, *record_dfs]).join(
        broadcast(with_header_layout(file_headers)), "file_id"
    )


def _scan(
    spark: SparkSession, listed: Sequence[CsvFile], max_bytes: int, line_limit: int
) -> list[Row]:
    """Collect the ``_profile_files`` results for all non-empty files.

    In uncompressed files, lines of ``line_limit`` bytes or more are never buffered, even if one
    spans the whole file. They are detected by comparing the bytes read with the file size.
    Compressed files have no known uncompressed size to compare against, so every line is read.
    """
    profile_dfs = []
    if compressed := [file for file in listed if file.may_be_compressed]:
        profile_dfs.append(_profile_files(_read_lines(spark, compressed), max_bytes))
    if uncompressed := [file for file in listed if not file.may_be_compressed]:
        lines_df = _read_lines(spark, uncompressed, **{LINE_LIMIT_OPTION: line_limit})
        file_sizes = ((file.file_id, file.size) for file in uncompressed if file.size)
        file_sizes = create_small_dataframe(
            spark, file_sizes, "file_id bigint, size bigint"
        )
        profiles_df = file_sizes.join(
            _profile_files(lines_df, max_bytes), "file_id", "left"
        )
        longest_expr = (
            f"IF(size - nvl(bytes_read, 0) > {max_bytes}, {line_limit}, longest)"
        )
        profile_dfs.append(with_columns(profiles_df, longest=longest_expr).drop("size"))
    try:
        return collect_bounded(
            union_all(profile_dfs).filter("longest IS NOT NULL"), "The list of files"
        )
    except Py4JJavaError as error:
        if match := FAILED_FILE_PATTERN.search(str(error)):
            raise InputError(
                f"{unquote(match[1])} cannot be read to its end"
            ) from error
        raise


def _profile_files(lines_df: DataFrame, max_bytes: int) -> DataFrame:
    """Compute each file's header, column count, maximum line length and bytes read.

    ``is_plain`` is true if the header is non-empty and every line is a well-formed record.
    """
    lines_df = with_columns(lines_df, bytes="octet_length(line)")
    stats_df = aggregate(
        with_columns(lines_df, line=f"IF(bytes > {max_bytes}, '', line)"),
        "file_id",
        first_line="min_by(line, position) FILTER (WHERE block = 0)",
        longest="max(bytes)",
        bytes_read="sum(bytes + 1)",
        kinds=f"collect_set({csv_text.is_plain('line')})",
    )
    return project(
        stats_df,
        "file_id",
        "longest",
        "bytes_read",
        header=csv_text.strip_line_ending("first_line"),
        width=f"size({csv_text.fields_of('header')})",
        is_plain="kinds = array(TRUE) AND header != ''",
    )


def _read_lines(
    spark: SparkSession, listed: Sequence[CsvFile], **options: int
) -> DataFrame:
    """Read lines with their file ``block`` offset and a ``position`` that increases within it.

    Spark sizes input partitions by bytes on disk. Compressed files are scanned separately to avoid
    skew: in a combined scan they would land in a few tasks, each with far more text than usual.
    """
    files_by_compression = defaultdict(list)
    for file in listed:
        files_by_compression[file.may_be_compressed].append(file)
    reader = spark.read.format("text").options(lineSep="\n", **options)
    position_expr = "monotonically_increasing_id()"
    return union_all(
        project(
            _read_with_file_ids(spark, reader, file_group),
            "file_id",
            "block",
            line="value",
            position=position_expr,
        )
        for file_group in files_by_compression.values()
    )


def _read_plain_records(
    spark: SparkSession, listed: Sequence[CsvFile], width: int
) -> DataFrame:
    """Read files with ``width`` columns. Records with another field count keep their raw line."""
    columns = [f"field_{i}" for i in range(width)]
    reader = spark.read.format("csv").schema(
        ", ".join(f"{c} string" for c in [*columns, "record"])
    )
    reader = reader.options(header=True, escape='"', columnNameOfCorruptRecord="record")
    fields_expr = array(f"nvl({column}, '')" for column in columns)
    return project(
        _read_with_file_ids(spark, reader, listed),
        "file_id",
        "record",
        fields=f"IF(record IS NULL, {fields_expr}, {csv_text.fields_of('record')})",
        is_header="FALSE",
    )


def _read_with_file_ids(
    spark: SparkSession, reader: DataFrameReader, listed: Sequence[CsvFile]
) -> DataFrame:
    paths = sorted({files.escape_glob(file.path) for file in listed})
    df = reader.options(**STRICT_OPTIONS).load(paths)
    df = with_columns(df, uri="_metadata.file_path", block="_metadata.file_block_start")
    file_ids_df = create_small_dataframe(
        spark, ((f.uri, f.file_id) for f in listed), "uri string, file_id bigint"
    )
    return df.join(broadcast(file_ids_df), "uri")
