"""Catalog access: tables over folders, partition discovery, views and SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# The folder name that stands for a null partition value.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _literal(value: str) -> str:
    """A SQL string literal; quotes, backslashes and control characters escaped."""
    chars = []
    for c in value:
        if c in "'\\" or not c.isprintable():
            chars.append(f"\\u{ord(c):04x}")
        else:
            chars.append(c)
    return "'" + "".join(chars) + "'"


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(spark: SparkSession, name: str, path: str, schema: StructType,
                   partition_by: list[str], fmt: str = "parquet",
                   options: dict[str, str] | None = None, written: DataFrame | None = None
                   ) -> None:
    """Create a catalog table over an existing folder if it is not there yet, then make
    partitions visible: of a table that was there those in ``written``, if given, else every
    partition in the folder (see ``refresh_partitions``)."""
    known = written is not None and spark.catalog.tableExists(name)
    opts = ", ".join(f"{_literal(k)} {_literal(v)}" for k, v in (options or {}).items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING {fmt} "
        + (f"OPTIONS ({opts}) " if opts else "")
        + (f"PARTITIONED BY ({', '.join(partition_by)}) " if partition_by else "")
        + f"LOCATION {_literal(path)}")
    if known and partition_by:
        add_partitions(spark, name, written.select(*partition_by).distinct())
    elif partition_by:
        refresh_partitions(spark, name)


def add_partitions(spark: SparkSession, name: str, partitions: DataFrame, at_once: int = 200
                   ) -> None:
    """Make the given partitions visible, without listing the table's folder.  They are those
    one run has written, so they are few beside the whole table."""
    found = [", ".join(f"`{column}` = {_literal(DEFAULT_PARTITION if value is None else str(value))}"
                       for column, value in row.asDict().items()) for row in partitions.collect()]
    for i in range(0, len(found), at_once):
        specs = " ".join(f"PARTITION ({spec})" for spec in found[i:i + at_once])
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")
    spark.catalog.refreshTable(name)


def refresh_partitions(spark: SparkSession, name: str) -> None:
    """Discover partitions added to the table's folder since it was created; until
    this runs, a newly landed partition is invisible to reads by name."""
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by name."""
    return spark.table(name)


def register_views(frames: dict[str, DataFrame]) -> None:
    """Expose DataFrames to ad hoc SQL under the given view names."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool = True
             ) -> DataFrame:
    """Read a plain CSV file or folder with a fixed schema, for ad hoc SQL."""
    return spark.read.schema(schema).option("header", str(header).lower()).csv(path)


def sql_over(spark: SparkSession, frames: dict[str, DataFrame], query: str) -> DataFrame:
    """Run ad hoc SQL over the given frames, each exposed under its view name."""
    register_views(frames)
    return spark.sql(query)
