"""Sinks: replacing tables, exporting CSV, loading CSV into a dataset, views, and
loads that replace only the partitions or deliveries they carry.

Tables are catalog entries over a storage location. Parquet is the default format;
format and writer options are arguments, so a warehouse connector plugs in the same
way. Writers never coalesce to one file: each task writes its own part.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from chartprep.sources.csv_files import read_csv


#: Formats whose tables are folders of files.
FILE_FORMATS = {"parquet", "orc", "csv", "json", "avro", "text"}


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_ident(name: str) -> str:
    return ".".join(map(_quoted, name.split(".")))


def _table_folder(spark: SparkSession, table: str) -> str:
    database, _, name = table.rpartition(".")
    return spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri.rstrip("/") + f"/{name}"


def _kind(spark: SparkSession, table: str) -> tuple[str, str]:
    """The columns with their types, and the format, of an existing table."""
    about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote_ident(table)}").collect()}
    return spark.table(table).schema.simpleString(), about.get("Provider", "").lower()


def replace_table(
    df: DataFrame,
    table: str,
    path: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Replace a named table with `df`'s rows. A rerun gives the same table, never an append.

    Every load writes a folder of its own below `path` (by default the table's place in its
    database), and the table points there only once the load is complete. So a load that
    fails leaves the table as it was, and whoever reads it meanwhile keeps reading the rows
    they began with. If columns and format are as before, that is a single change in the
    catalog; else the table is created anew. Folders of earlier loads stay until the storage
    expires them. Formats without files are written by their own overwriting.
    """
    spark, options = df.sparkSession, dict(options or {})
    writer = df.write.format(fmt).options(**options)
    if fmt.lower() not in FILE_FORMATS:
        writer.mode("overwrite").saveAsTable(table)
        return
    version = f"{(path or _table_folder(spark, table)).rstrip('/')}/load-{uuid.uuid4().hex}"
    (writer.partitionBy(*partition_by) if partition_by else writer).save(version)
    name = _quote_ident(table)
    columns = [c for c in df.columns if c not in partition_by] + list(partition_by)
    kind = df.select(*map(_quoted, columns)).schema.simpleString(), fmt.lower()
    if spark.catalog.tableExists(table) and not partition_by and _kind(spark, table) == kind:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
        return
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    fields = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in df.select(*map(_quoted, columns)).schema)
    given = ", ".join(f"'{k}' = '{v}'" for k, v in options.items() if k != "path")
    spark.sql(
        f"CREATE TABLE {name} ({fields}) USING {fmt}" + (f" OPTIONS ({given})" if given else "")
        + (f" PARTITIONED BY ({', '.join(map(_quoted, partition_by))})" if partition_by else "") + f" LOCATION '{version}'"
    )
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")


def save(df: DataFrame, fmt: str, options: Mapping[str, str]) -> None:
    """Replace what a sink holds with `df`'s rows: any format Spark knows or a connector
    adds, addressed by its options (such as `path`, or a connector's `table`)."""
    df.write.format(fmt).mode("overwrite").options(**options).save()


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a dataset (database) if it does not exist."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_ident(database)}{loc}")


def create_view(
    spark: SparkSession, view: str, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Create or replace a view over a table: every column, or the chosen ones.

    The view stores the query, not rows, so later loads of the table show through it.
    """
    cols = ", ".join(_quote_ident(c) for c in columns) if columns else "*"
    spark.sql(f"CREATE OR REPLACE VIEW {_quote_ident(view)} AS SELECT {cols} FROM {_quote_ident(table)}")
    return spark.table(view)


def create_view_of_files(spark: SparkSession, view: str, path: str, columns: Sequence[str]) -> None:
    """Create or replace a view over chosen columns of the Parquet files in a folder, later ones included."""
    chosen = ", ".join(map(_quoted, columns))
    spark.sql(f"CREATE OR REPLACE VIEW {_quote_ident(view)} AS SELECT {chosen} FROM parquet.{_quoted(path)}")


# Writer settings for CSV exports: a header, quotes doubled inside quoted fields, and
# leading or trailing spaces kept (Spark's CSV writer trims them by default).
CSV_EXPORT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, options: Mapping[str, str] | None = None) -> None:
    """Write rows as CSV with a header, replacing earlier output; fields holding commas
    or quotes are quoted, inner quotes doubled, surrounding spaces kept."""
    opts = {**CSV_EXPORT_OPTIONS, **dict(options or {})}
    df.write.mode("overwrite").options(**opts).csv(path)


def load_csv_table(
    spark: SparkSession,
    csv_path: str,
    database: str,
    table: str,
    location: str | None = None,
    database_location: str | None = None,
) -> DataFrame:
    """Create the dataset if missing and a table in it from a CSV file, with types
    detected from the file; returns the loaded table."""
    create_database(spark, database, database_location)
    name = f"{database}.{table}"
    replace_table(read_csv(spark, csv_path), name, path=location)
    return spark.table(name)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write `df` partitioned by the given columns, replacing only the partitions its
    rows fall into; other partitions stay. Rerunning a load gives the same content.

    Rows are first rebalanced on the partition columns, so each partition is written by
    a few tasks of the advisory size instead of a small file from every task, and a
    large partition is split rather than left to one task.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
