"""Transaction feed files: ``;``-separated text with a header line, one file per day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F

from cardwatch import schemas

TXN_PREFIX = "transactions"
# Streams skip files much older than the newest one unless told otherwise; a late delivery must still load.
ANY_AGE = "36500d"


def transaction_lines(reader, inbox: str, prefix: str) -> DataFrame:
    return reader.option("pathGlobFilter", f"{prefix}*").text(inbox).select("value", F.col("_metadata.file_name").alias(
        "file_name"))


def _is_header() -> Column:
    """Whether the line's ``cells`` name every column; lines without the first name are not looked at closer."""
    names = F.array(*[F.lit(c) for c in schemas.TXN_FILE_COLUMNS])
    full = F.size(F.array_except(names, F.col("cells"))) == 0
    return F.when(F.contains("value", F.lit(schemas.TXN_FILE_COLUMNS[0])), full).otherwise(False)


def file_catalog(lines: DataFrame) -> list[Row]:
    """One row per file of ``lines`` (``value``, ``file_name``): its name, header cells, number of
    data lines, version and fault.

    The version is the same for files with the same lines, in any order. The
    fault is null, or says why the file cannot be loaded. Only one row per file
    reaches the driver.
    """
    cells = lines.filter("value <> ''").select("file_name", "value", F.split("value", ";").alias("cells"))
    cells = cells.withColumn("is_header", _is_header())
    # Collecting the few headers lets Spark hash the lines by file; a minimum of texts would sort them all.
    headers = F.collect_set(F.when(F.col("is_header"), F.col("cells")))
    sums = [F.sum(F.xxhash64("value", F.lit(k)).cast("decimal(38,0)")) for k in (0, 1)]
    per_file = cells.groupBy("file_name").agg(
        F.array_min(headers).alias("header"), F.count_if(~F.col("is_header")).alias("row_count"),
        F.min(F.size("cells")).alias("narrowest"), F.max(F.size("cells")).alias("widest"),
        F.concat_ws(":", F.count(F.lit(1)), *sums).alias("version"))
    fits = F.coalesce((F.col("narrowest") == F.size("header")) & (F.col("widest") == F.size("header")), F.lit(False))
    fault = F.when(~fits, F.lit("no full header, or a line that does not fit it"))
    return per_file.select("file_name", "header", "row_count", "version", fault.alias("fault")).collect()


def parse_files(lines: DataFrame, files: list[Row]) -> DataFrame:
    """The data lines of the given files, as found by :func:`file_catalog`, as staged rows.

    Files with equal headers are parsed together with the header as a constant,
    so no line has to be joined to its header.
    """
    by_header: dict[tuple, list[str]] = {}
    for f in files:
        by_header.setdefault(tuple(f["header"]), []).append(f["file_name"])
    parts = [lines.filter("false").select(*[F.lit(None).cast("string").alias(c) for c in schemas.TXN_FILE_COLUMNS],
                                          "file_name")]
    for header, names in by_header.items():
        own = lines.filter(F.col("file_name").isin(names) & (F.col("value") != ""))
        rows = own.select("file_name", "value", F.split("value", ";").alias("cells")).filter(~_is_header())
        parts.append(rows.select(*[F.nullif(F.get("cells", F.lit(header.index(c))), F.lit("")).alias(c)
                                   for c in schemas.TXN_FILE_COLUMNS], "file_name"))
    return reduce(DataFrame.unionByName, parts)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Lines (``value``, ``file_name``) of whole files as staged rows, every value as text.

    A file's header line names its columns, in any order and among others.
    Values are copied as they stand, quotes included; empty fields become null.
    A file without a full header, or a line with another number of fields than
    its header, fails the load.
    """
    files = file_catalog(lines)
    for f in files:
        if f["fault"]:
            raise ValueError(f"{f['fault']}, in {f['file_name']}")
    return parse_files(lines, files)


def read_transaction_files(spark: SparkSession, inbox: str, prefix: str = TXN_PREFIX) -> DataFrame:
    """All rows of the transaction files in ``inbox`` whose names start with ``prefix``, with their file's name."""
    return parse_lines(transaction_lines(spark.read, inbox, prefix))


def archiving(reader, archive_dir: str | None):
    """The stream reader, set to move files into ``archive_dir`` (if given) once their batch is committed.

    Spark may leave the latest batch's files in place for a while; the
    checkpoint, not the move, is what guarantees that each file loads once.
    """
    if archive_dir is None:
        return reader
    return reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)


def stream_transaction_files(spark: SparkSession, inbox: str, prefix: str = TXN_PREFIX,
                             files_per_batch: int | None = None, archive_dir: str | None = None) -> DataFrame:
    """The files' lines as a stream that reads each new file once; apply :func:`parse_lines` to each batch."""
    reader = archiving(spark.readStream.option("maxFileAge", ANY_AGE), archive_dir)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return transaction_lines(reader, inbox, prefix)
