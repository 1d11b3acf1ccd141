"""File sinks and file sources: staged CSV feeds, JSON exports and warehouse tables.

A "file" written here is a Spark output folder of part files.  Sorted output
is written with a global ``orderBy`` (range partitioning), so a hot region is
spread over many writer tasks and the part files, read in name order, are in
sort order.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Text layout of staged CSV feeds.
_CSV_OPTIONS = {
    "header": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none when it does not exist."""
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def empty_files(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the files matching ``pattern`` that hold nothing; Spark's own readers pass over them."""
    fs, p = _fs(spark, pattern)
    return [s.getPath().getName() for s in fs.globStatus(p) or [] if s.isFile() and s.getLen() == 0]


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file, whole."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole or not at all; raises if it exists."""
    folder, name = path.rsplit("/", 1)
    waiting = f"{folder}/_{name}-{uuid.uuid4().hex[:12]}"
    fs, p = _fs(spark, waiting)
    stream = fs.create(p)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    # This rename refuses an existing target, so of two writers only one succeeds.
    jvm = spark.sparkContext._jvm
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.makeQualified(p).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(fs.makeQualified(p), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path)), no_options)
    except Py4JJavaError as error:
        fs.delete(p, False)
        if path_exists(spark, path):
            raise FileExistsError(path) from error
        raise


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never a caller's path)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def write_csv(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write one CSV (a folder of part files) with a header, rows in ``order``."""
    df.orderBy(*order).write.options(**_CSV_OPTIONS).csv(path)


def write_csv_per_region(df: DataFrame, out_dir: str, prefix: str, order: Sequence[str]) -> list[str]:
    """Write one CSV per region, named ``<prefix>_<region>.csv``, rows ordered by ``order``.

    The rows are range-partitioned on (region, order) and written with
    ``partitionBy("region")``; each region's folder is then renamed to its
    feed name.  The region is not repeated inside the files: a reader takes
    it from the file name.  ``out_dir`` must not exist yet.
    """
    spark = df.sparkSession
    if path_exists(spark, out_dir):
        raise FileExistsError(out_dir)
    staging = f"{out_dir}/_by_region"
    df.orderBy("region", *order).write.partitionBy("region").options(**_CSV_OPTIONS).csv(staging)
    fs, p = _fs(spark, staging)
    written = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("region="):
            region = name[len("region=") :]
            target = f"{out_dir}/{prefix}_{region}.csv"
            _rename(spark, f"{staging}/{name}", target)
            written.append(target)
    remove_own_folder(spark, staging)
    return sorted(written)


def read_csv_per_region(spark: SparkSession, in_dir: str, prefix: str) -> DataFrame:
    """Read every ``<prefix>_<region>.csv`` under ``in_dir`` as text, tagging rows with the file's region.

    Columns are taken by header name; every value stays text and an empty
    field reads as NULL.
    """
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(f"{in_dir}/{prefix}_*.csv")
    region = F.regexp_extract(F.col("_metadata.file_path"), rf"/{prefix}_([^/]+?)\.csv(/|$)", 1)
    return raw.select(region.alias("region"), *[F.col(f"`{c}`") for c in raw.columns])


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line, keys in column order, NULLs written as ``null``, dates as YYYY-MM-DD."""
    df.write.option("ignoreNullFields", "false").option("dateFormat", "yyyy-MM-dd").json(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a warehouse table in full (Parquet).  A rerun writes the same table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
