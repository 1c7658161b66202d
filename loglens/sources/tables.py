"""Reading the raw tables.

Every source is a Parquet table of raw lines (or typed dump rows) stored as
``<folder>/<name>.parquet``.  Readers are lazy: Catalyst prunes the columns a
job uses and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder, as ``value``."""
    return spark.read.text(path)


def read_delimited(spark: SparkSession, path: str, schema, sep: str = "\t") -> DataFrame:
    """Typed scan of headerless delimited text; quotes are not special."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("quote", "")
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def import_csv(spark: SparkSession, path: str, schema, output: str) -> DataFrame:
    """Load CSV files with a header into a Parquet table at ``output``,
    skipping lines that do not fit the schema; returns that table.

    Quoted fields may hold doubled quotes and line breaks.  A row is skipped when a field does not parse as its column's type or
    the field count differs.  The rows are written whole in the same pass
    that parses them: the CSV reader parses only the columns a query asks
    for, so a lazy filter on the corrupt-record column would keep lines that
    are malformed in columns a later projection leaves out (and Spark
    refuses queries that read that column alone, such as ``count()``).
    Fails if ``output`` exists.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType, StructField, StructType

    with_corrupt = StructType(list(schema.fields) + [StructField("_corrupt", StringType())])
    df = (
        spark.read.schema(with_corrupt)
        .option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt")
        .csv(path)
    )
    df.where(F.col("_corrupt").isNull()).drop("_corrupt").write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)
