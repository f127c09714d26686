"""Read and write CSV files with headers, using the same strict parsing as for delivered records.

Spark's built-in reader accepts unclosed quotes and blank records, and its multiline mode reads each
file in a single task, so files are read as text lines instead. A line with an odd number of quotes
either starts or ends a multiline record. Counting these lines per file split tells each task
whether it starts inside a quoted field. Only splits that overlap multiline records are shuffled.
The count requires an extra scan, which ``load_csv`` skips for the large files unless single-line
parsing fails.
"""

import logging
from collections.abc import Callable
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from lapsewise.functions.csv_fields import (
    unquote_field,
    has_unclosed_quote,
    split_record,
)
from lapsewise.runtime.scratch import materialize
from lapsewise.runtime.session import clone_session
from lapsewise.schemas import AISLES, DEPARTMENTS, PRODUCTS, RawTable

log = logging.getLogger(__name__)

T = TypeVar("T")

_SPLIT_KEYS = ["task", "file", "start"]
_MULTILINE_TABLES = (AISLES, DEPARTMENTS, PRODUCTS)

# Size of the ID range that ``monotonically_increasing_id`` reserves for each partition.
_ROW_IDS_PER_TASK = 2**33


def load_csv(
    spark: SparkSession,
    input_dir: str,
    table: RawTable,
    write_fn: Callable[[DataFrame], T],
) -> T:
    """Pass the result of ``read_csv`` to ``write_fn``, scanning the files only once if possible.

    Only name columns are likely to contain line breaks, so other tables are first read in
    single-line mode. On a parse error, ``write_fn`` is retried in multiline mode, and any error
    from that attempt propagates.
    """
    if table not in _MULTILINE_TABLES:
        try:
            return write_fn(read_csv(spark, input_dir, table, multi_line=False))
        except (PySparkException, Py4JJavaError) as error:
            if "USER_RAISED_EXCEPTION" not in str(error):
                raise
            log.warning(
                "%s: not every line is a record, so it is read again", table.file_name
            )
    return write_fn(read_csv(spark, input_dir, table))


def read_csv(
    spark: SparkSession, input_dir: str, table: RawTable, multi_line: bool = True
) -> DataFrame:
    """Read a table's CSV file or directory by column position, failing on malformed records.

    Large files are read in parallel, even if quoted fields span lines. With ``multi_line=False``,
    the input is scanned only once and multiline records are treated as malformed.
    """
    path = f"{input_dir}/{table.file_name}"
    text = col("text")
    records = (
        _read_multiline_records(spark, path, table)
        if multi_line
        else _read_single_line_records(spark, path, table)
    )
    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    fields = _split_fields(records.select(text_without_cr.alias("text")), table)
    return fields.select(*[_cast_field(table, name) for name in table.columns])


def write_csv(
    df: DataFrame,
    output_dir: str,
    table: RawTable,
    mode: str = "error",
    codec: str | None = None,
) -> None:
    """Write a table as a directory of CSV files with headers that round-trips via ``read_csv``.

    Gzip files are not splittable, so with that ``codec`` each file is read back by a single task.
    """
    df.select(*table.columns).write.csv(
        f"{output_dir}/{table.file_name}",
        mode=mode,
        compression=codec,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _read_single_line_records(
    spark: SparkSession, path: str, table: RawTable
) -> DataFrame:
    """Return the ``text`` of each line, excluding headers.

    Each split gets its own task, so a header is the first line of a task that starts at offset 0.
    """
    one_split_per_task = {
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        ),
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    }
    lines = clone_session(spark, one_split_per_task).read.text(path, lineSep="\n")
    is_first_in_task = monotonically_increasing_id() % _ROW_IDS_PER_TASK == 0
    is_header = is_first_in_task & (col("_metadata.file_block_start") == 0)
    text = col("value")
    parse_error = _raise_parse_error(
        table, "a header is not one line", col("_metadata.file_path")
    )
    is_record = when(~is_header, True).when(
        has_unclosed_quote(text) | text.rlike(r"\r."), parse_error
    )
    return lines.filter(is_record).select(text.alias("text"))


def _read_multiline_records(
    spark: SparkSession, path: str, table: RawTable
) -> DataFrame:
    """Return the ``text`` of each record, excluding headers and reassembling multiline records."""
    lines = spark.read.text(path, lineSep="\n").select(
        spark_partition_id().alias("task"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("text"),
    )
    split_stats = _summarize_splits(lines)
    row_id = col("place")
    text = col("text")
    has_multiline = col("tangled")
    is_header = when(
        row_id.between(col("first"), col("last")),
        when((col("start") > 0) | (row_id > col("first")), False)
        .when(
            text.rlike(r"\r."),
            _raise_parse_error(table, "lines do not end in line feeds", col("file")),
        )
        .otherwise(True),
    ).otherwise(
        _raise_parse_error(table, "a file changed while it was read", col("file"))
    )

    # Safe to broadcast: Spark already holds one entry per split to plan the scan.
    lines_with_stats = lines.join(broadcast(split_stats), _SPLIT_KEYS, "left")
    records = lines_with_stats.filter(
        ~has_multiline.eqNullSafe(True) & ~is_header
    ).select("text")
    if _has_quoted_line_breaks(split_stats):
        lines_to_merge = lines_with_stats.filter(has_multiline).withColumn(
            "is_header", is_header
        )
        records = records.union(_reassemble_records(lines_to_merge))
    return records


def _quote_parity() -> Column:
    return has_unclosed_quote(col("text")).cast("long")


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` row IDs and the quote statistics of each split.

    ``odd_before`` counts earlier lines in the file with an odd number of quotes, and ``tangled``
    flags splits that overlap a multiline record.
    """
    split_stats = lines.groupBy(_SPLIT_KEYS).agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.sum(_quote_parity()).alias("odd"),
    )
    odd_before = F.sum("odd").over(Window.partitionBy("file").orderBy("start")) - col(
        "odd"
    )
    has_multiline = (col("odd") > 0) | (odd_before % 2 == 1)
    return materialize(
        split_stats.withColumns({"odd_before": odd_before, "tangled": has_multiline})
    )


def _has_quoted_line_breaks(split_stats: DataFrame) -> bool:
    """Return whether any file contains a multiline record.

    Raises ValueError if a file ends inside quotes, before its remaining lines are collected into
    a single record.
    """
    file_stats = (
        split_stats.filter("tangled").groupBy("file").agg(F.sum("odd").alias("odd"))
    )
    unclosed_quote_file = when(col("odd") % 2 == 1, col("file"))
    num_files, malformed_file = file_stats.agg(
        count("*"), F.min(unclosed_quote_file)
    ).first()
    if malformed_file:
        raise ValueError(f"{malformed_file}: a quote is never closed")
    return num_files > 0


def _reassemble_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record. Single-line records bypass the aggregation."""
    running_count = col("odd_before") + F.sum(_quote_parity()).over(
        Window.partitionBy(_SPLIT_KEYS).orderBy("place")
    )
    lines_with_counts = lines.withColumn("odd_before", running_count - _quote_parity())
    is_single_line = (_quote_parity() == 0) & (col("odd_before") % 2 == 0)
    sorted_lines = sort_array(collect_list(struct("start", "place", "text")))["text"]
    multiline_records = (
        lines_with_counts.filter(~is_single_line)
        .groupBy("file", shiftright("odd_before", 1))
        .agg(
            array_join(sorted_lines, "\n").alias("text"),
            F.max("is_header").alias("is_header"),
        )
    )
    records = lines_with_counts.filter(is_single_line).unionByName(
        multiline_records, allowMissingColumns=True
    )
    return records.filter(~col("is_header")).select("text")


def _split_fields(records: DataFrame, table: RawTable) -> DataFrame:
    num_fields = len(table.columns)
    parse_error = _raise_parse_error(
        table, f"a record does not have {num_fields} fields", col("text")
    )
    return (
        records.withColumn("found", split_record(col("text")))
        .withColumn(
            "fields",
            when(size("found") == num_fields, col("found")).otherwise(parse_error),
        )
        .select(
            *[
                unquote_field(get("fields", i)).alias(n)
                for i, n in enumerate(table.columns)
            ]
        )
    )


def _cast_field(table: RawTable, name: str) -> Column:
    text, data_type = col(name), table.columns[name]
    if data_type == "string":
        return text
    parse_error = when(
        text.isNotNull(),
        _raise_parse_error(table, f"{name} is not a valid {data_type}", text),
    )
    return coalesce(text.try_cast(data_type), parse_error).alias(name)


def _raise_parse_error(table: RawTable, message: str, detail: Column) -> Column:
    return raise_error(concat(lit(f"{table.file_name}: {message}: "), detail))
