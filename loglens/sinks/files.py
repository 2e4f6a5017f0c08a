"""File sinks: the formatted text log, the day-partitioned clean table and
comma-joined report partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import schemas


def formatted_lines(formatted: DataFrame) -> DataFrame:
    """Formatted rows as one text column: time, URL, traffic and address joined by tabs."""
    return formatted.select(F.concat_ws("\t", "time", "url", "traffic", "ip").alias("value"))


def write_formatted_log(formatted: DataFrame, path: str) -> None:
    """Write formatted rows as tab-separated text lines to a new folder.

    No header, quoting or escaping.  Fails, leaving the existing output intact,
    when ``path`` already exists.
    """
    formatted_lines(formatted).write.mode("errorifexists").text(path)


def write_clean_log(
    clean: DataFrame,
    path: str,
    replace_days_only: bool = False,
    one_file_per_day: bool = False,
) -> None:
    """Write clean rows as Parquet under ``dt=VALUE`` folders.

    By default the whole previous table is replaced.  With ``replace_days_only``
    only the day folders present in ``clean`` are replaced and every other day is
    left as it was.  With ``one_file_per_day`` rows are shuffled by day so each
    day folder gets exactly one file (parsing and conversion stay parallel; only
    the final write of each day is one task); otherwise the shuffle is a
    rebalance, which lets adaptive execution split large days into several
    files of similar size.
    """
    rows = clean.select(*schemas.CLEAN_COLUMNS)
    rows = rows.repartition("dt") if one_file_per_day else rows.hint("rebalance", "dt")
    writer = rows.write.mode("overwrite").partitionBy("dt")
    if replace_days_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def day_files(spark: SparkSession, path: str) -> DataFrame:
    """Per day folder of a partitioned table: data files and rows stored there.

    Columns: ``dt, files, rows``.
    """
    stored = spark.read.schema(schemas.CLEAN).parquet(path)
    return stored.groupBy("dt").agg(
        F.count_distinct(F.col("_metadata.file_path")).alias("files"),
        F.count(F.lit(1)).alias("rows"),
    )


def comma_line(columns) -> F.Column:
    """Columns as decimal text joined by commas; a NULL becomes an empty field."""
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def write_text_partition(
    rows: DataFrame,
    location: str,
    partition_col: str,
    partition_value: str,
    data_cols,
) -> str:
    """Write the rows of one partition value as comma-joined text lines.

    Each line is the data columns and then the partition value, for example
    ``7,3,20240310``.  Rows whose ``partition_col`` differs from the value are
    dropped.  The folder ``location/partition_col=value`` is replaced; other
    folders are untouched.  Returns the folder written.
    """
    if not partition_value or partition_value in (".", "..") or any(c in partition_value for c in "/\\"):
        raise ValueError(f"partition value cannot name a folder: {partition_value!r}")
    folder = f"{location.rstrip('/')}/{partition_col}={partition_value}"
    day_rows = rows.where(F.col(partition_col) == F.lit(partition_value))
    day_rows.select(comma_line([*data_cols, partition_col]).alias("value")).write.mode("overwrite").text(folder)
    return folder
