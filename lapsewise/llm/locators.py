"""Locate Parquet rows by file and row index, and fetch them without shuffling the source."""

from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    regexp_replace,
    shiftright,
    struct,
    substring,
)

LOCATOR = "struct<file: string, row: long>"

# Spark's bitmaps are 4 KiB each, so a pass broadcasts 64 MiB and covers up to 537 million rows.
_BITMAPS_PER_PASS = 2**14


def locator() -> Column:
    """Return a struct with the file path and row index of a row read from Parquet."""
    return struct(_file(), col("_metadata.row_index").alias("row")).alias("locator")


def fetch_rows(source: DataFrame, locators: DataFrame, path: str) -> DataFrame:
    """Copy the rows of a Parquet scan whose ``locator`` is in ``locators`` to a new directory.

    The requested rows are encoded as bitmaps. Files are split across passes to bound the size of
    each broadcast. Each file is read at most once, and files with no requested rows are skipped.
    """
    rows = source.withColumn("locator", locator())
    file = col("locator.file").alias("_file")
    pos = col("locator.row") + 1
    bucket = bitmap_bucket_number(pos).alias("_stretch")
    bit = bitmap_bit_position(pos)
    byte = conv(
        F.hex(substring("_marks", shiftright(bit, 3).cast("int") + 1, 1)), 16, 10
    )

    # Safe to collect: Spark already lists at least these files to plan any scan of the source.
    bitmap_counts = sorted(
        locators.select(file, bucket).distinct().groupBy("_file").count().collect()
    )
    files_by_pass = defaultdict(list)
    for (name, _), running_total in zip(
        bitmap_counts, accumulate(n for _, n in bitmap_counts)
    ):
        files_by_pass[running_total // _BITMAPS_PER_PASS].append(name)
    for files in files_by_pass.values() or [[]]:
        grouped = locators.filter(file.isin(files)).groupBy(file, bucket)
        bitmaps = broadcast(grouped.agg(bitmap_construct_agg(bit).alias("_marks")))
        scanned = rows.filter(_file().isin(files)).select("*", file, bucket)
        matched = scanned.join(bitmaps, ["_file", "_stretch"])
        matched = matched.filter(getbit(byte.cast("int"), (bit % 8).cast("int")) == 1)
        matched.select(rows.columns).write.mode("append").parquet(path)
    return source.sparkSession.read.schema(rows.schema).parquet(path)


def _file() -> Column:
    """Return the file path without its URI scheme, which streams and batches format differently."""
    return regexp_replace("_metadata.file_path", r"^\w+:/+", "/").alias("file")
