"""Sinks: delimited text exports, partitioned tables, catalog registration
and a storage inventory of written files."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def export_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = False) -> None:
    """Replace the folder's contents with delimited text part files.

    Values are written as they are, with no quoting or escaping, so the
    output is the plain ``a<TAB>b`` text line tools expect; NULL becomes \\N.
    """
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in df.columns])
    out = df.select(line.alias("value"))
    if header:
        # A header is only meaningful in one file, so the rows are first
        # merged into one partition; use it for reports, not for bulk output.
        head = df.sparkSession.createDataFrame([(sep.join(df.columns), 0)], "value string, _o int")
        out = head.unionByName(out.withColumn("_o", F.lit(1))).coalesce(1).sortWithinPartitions("_o").drop("_o")
    out.write.mode("overwrite").text(path)


def write_partitioned(df: DataFrame, path: str, by: list[str]) -> None:
    """Write a table laid out by ``by``, replacing only the partitions present."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def partition_values(spark: SparkSession, path: str, column: str) -> DataFrame:
    """The values of a partition column present in a written table."""
    return spark.read.parquet(path).select(column).distinct()


def register_table(
    spark: SparkSession,
    database: str,
    name: str,
    ddl: str,
    location: str,
    partitioned_by: list[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Expose files as ``database.name``, replacing an earlier registration.

    The table is external: dropping it never deletes the files.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE {database}.{name} ({ddl}) USING {fmt}{parts} LOCATION '{location}'")
    if partitioned_by:
        spark.sql(f"ALTER TABLE {database}.{name} RECOVER PARTITIONS")


def write_text_files(lines: DataFrame, root: str, name_col: str = "file_name", order_col: str = "line_id",
                     partitions: int | None = None) -> None:
    """Write lines as text, one folder per distinct file name, each holding
    that file's lines in order."""
    rows = lines.select(name_col, order_col, "value")
    (
        (rows.repartition(partitions, name_col) if partitions else rows.repartition(name_col))
        .sortWithinPartitions(name_col, order_col)
        .drop(order_col)
        .write.mode("errorifexists")
        .partitionBy(name_col)
        .text(root)
    )


def dataset_inventory(spark: SparkSession, root: str, block_size: int = 134217728, replication: int = 3,
                      name_col: str = "file_name") -> DataFrame:
    """Files, bytes, replicated bytes and blocks per directory of a file set
    written by ``write_text_files``.

    Sizes come from file metadata (a ``binaryFile`` scan that never reads
    file contents).  The directory of a file is its name up to the last '/'.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "part-*")
        .load(root)
        .select(name_col, "length")
        .groupBy(name_col)
        .agg(F.sum("length").alias("bytes"))
    )
    directory = F.when(F.instr(F.col(name_col), "/") > 0,
                       F.regexp_extract(F.col(name_col), r"^(.*)/[^/]*$", 1)).otherwise(F.lit(""))
    return (
        files.groupBy(directory.alias("directory"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("bytes").cast("bigint").alias("bytes"),
            F.sum(F.ceil(F.col("bytes") / F.lit(block_size))).cast("bigint").alias("blocks"),
        )
        .select("directory", "files", "bytes", (F.col("bytes") * replication).alias("replicated_bytes"), "blocks")
    )


def _location(spark: SparkSession, table: str, partition: str = "") -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table} {partition}").collect()
    return next(r["data_type"] or r["col_name"] for r in rows if r["col_name"] == "Location")


def restamp_partition(spark: SparkSession, table: str, column: str, old, new) -> None:
    """Move the rows of partition ``column=old`` of a catalog table to ``new``.

    When ``new`` is not a partition yet this is a catalog rename: no data
    file is read or written.  Otherwise the rows of both are written to a new
    folder, the catalog switches ``new`` to it in one step, and ``old`` is
    dropped from the catalog.  The folder's name tells which files of ``old`` it
    took in, so after a failure at any step the move can simply run again.
    Files stay where they are; the table is external.  Equal values leave
    the table as it is.
    """
    if str(old) == str(new):
        return
    existing = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    if f"{column}={old}" not in existing:
        return
    before, after = f"PARTITION ({column}={old})", f"PARTITION ({column}={new})"
    if f"{column}={new}" not in existing:
        spark.sql(f"ALTER TABLE {table} {before} RENAME TO {after}")
        return
    spark.catalog.refreshTable(table)
    rows = spark.table(table)
    files = sorted(rows.where(F.col(column) == old).inputFiles())
    taken = hashlib.sha256("\n".join(files).encode()).hexdigest()[:16]
    if f"-with-{taken}-" not in _location(spark, table, after):
        target = f"{_location(spark, table).rstrip('/')}-moved/{new}-with-{taken}-{uuid.uuid4().hex[:8]}"
        rows.where(F.col(column).isin(old, new)).drop(column).write.parquet(target)
        spark.sql(f"ALTER TABLE {table} {after} SET LOCATION '{target}'")
    spark.sql(f"ALTER TABLE {table} DROP {before}")
    spark.catalog.refreshTable(table)
