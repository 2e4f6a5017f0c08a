"""Sources: text log folders, the formatted log, the clean table, delimited text."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens import schemas
from loglens.functions.once import with_columns_once
from loglens.functions.text import field, only_separators, split_fields, strip_trailing_cr


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _plain_path(path: str) -> str:
    """A path without a ``file:`` scheme and without a trailing slash."""
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            path = path[len(scheme):]
            break
    return path.rstrip("/")


def read_log_lines(
    spark: SparkSession,
    root: str,
    relative_file: bool = True,
    line_numbers: bool = False,
) -> DataFrame:
    """Read every text file under ``root`` (subfolders included), one row per line.

    Lines end at ``\\n``; a carriage return just before it belongs to the line
    ending and is dropped, while a carriage return elsewhere is kept.  Empty lines
    give an empty ``value``.  ``file`` is the path of the file the line came from,
    relative to ``root`` when ``relative_file`` is set.

    With ``line_numbers`` a 1-based ``line_no`` is added without gathering a
    file in one task: ``monotonically_increasing_id`` numbers rows by (input
    split, position), and a file's lines are contiguous and in order within
    each split, with splits in file order.  So a line's number is its distance
    from the first id of its (file, split) group plus the lines of the file's
    earlier splits; both come from a small per-(file, split) aggregate joined
    back, and the ids are the same on every evaluation of the scan.

    Columns: ``file STRING, value STRING`` (and ``line_no BIGINT``).
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .option("wholetext", "false")
        .text(root)
    )
    # The metadata path is a URI: percent-decode it, keeping a literal "+".
    path = F.try_url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    if relative_file:
        anchor = _plain_path(root) + "/"
        position = F.instr(path, anchor)
        path = F.when(position > 0, path.substr(position + len(anchor), F.length(path))).otherwise(path)
    rows = lines.select(path.alias("file"), strip_trailing_cr(F.col("value")).alias("value"))
    if not line_numbers:
        return rows
    rows = rows.withColumn("_seq", F.monotonically_increasing_id()).withColumn(
        "_split", F.shiftright(F.col("_seq"), 33)
    )
    splits = rows.groupBy("file", "_split").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = rows.join(splits.select("file", "_split", "_first", "_before"), ["file", "_split"])
    line_no = (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("bigint")
    return numbered.select("file", "value", line_no.alias("line_no"))


def parse_formatted_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Split formatted log lines into time, URL, traffic and address.

    Fields are separated by tabs; empty fields at the end of a line are dropped
    before counting, so a trailing tab is harmless and an empty address leaves
    three fields.  ``n_fields`` keeps the count for the field-count filter;
    missing fields are NULL and fields after the fourth are ignored.  Other
    columns of ``lines`` are kept in front.
    """
    keep = [c for c in lines.columns if c != value_col]
    staged = with_columns_once(lines, {"_fields": split_fields(F.col(value_col), "\t")})
    fields = F.col("_fields")
    # A line of tabs only has no field left at all.
    no_field = only_separators(F.col(value_col), "\t")
    return staged.select(
        *keep,
        F.when(~no_field, field(fields, 0)).alias("time"),
        field(fields, 1).alias("url"),
        field(fields, 2).alias("traffic"),
        field(fields, 3).alias("ip"),
        F.when(no_field, F.lit(0)).otherwise(F.size(fields)).alias("n_fields"),
    )


def read_clean_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the day-partitioned clean table with its fixed schema.

    Passing the schema keeps the partition column ``dt`` as text (``20240305``,
    ``19700101`` or ``notadate``), never a number or a date, and a filter on
    ``dt`` prunes the day folders that are read.
    """
    return spark.read.schema(schemas.CLEAN).parquet(path)


def parse_delimited(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse ``name,age`` lines into two nullable text columns.

    Empty lines give no row.  ``name`` is the text before the first comma (or
    the whole line), unchanged.  ``age`` is the second comma-separated field with
    spaces and tabs removed at both ends; NULL when the line has no comma or
    nothing follows it.  Later fields are ignored and ``age`` stays text.
    """
    staged = with_columns_once(lines.where(F.col(value_col) != ""), {"_fields": split_fields(F.col(value_col), ",")})
    age = F.regexp_replace(field(F.col("_fields"), 1), "^[ \\t]+|[ \\t]+\\z", "")
    return staged.select(
        F.substring_index(F.col(value_col), ",", 1).alias("name"),
        age.alias("age"),
    )


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Read comma-separated ``name,age`` text files (see ``parse_delimited``)."""
    return parse_delimited(spark.read.option("lineSep", "\n").text(path))
