"""Mart sinks: headerless CSV exports and relational tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class CsvSink:
    """One folder of headerless CSV files per table; a write replaces the folder.

    Files are written in parallel (any number of part files); ``single_file``
    asks for one part, which funnels the table through one task and is meant only
    for small extracts.  Text reads back as it was: outer spaces stay, a quote is
    doubled, and values may hold newlines and backslashes.
    """

    EXACT_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

    def __init__(self, root: str, header: bool = False, single_file: bool = False):
        self.root = root.rstrip("/")
        self.header = header
        self.single_file = single_file

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, df: DataFrame, table: str) -> None:
        out = df.coalesce(1) if self.single_file else df
        out.write.mode("overwrite").options(header=self.header, **self.EXACT_TEXT).csv(self.path(table))

    def read(self, spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
        return (spark.read.schema(schema).options(header=self.header, multiLine=True, lineSep="\n", **self.EXACT_TEXT)
                .csv(self.path(table)))


class JdbcSink:
    """Tables of a relational database.

    A write empties the table with TRUNCATE and inserts the rows in parallel
    batches, so the table's definition, primary key and column types stay as the
    database declares them (an overwrite without truncate would drop and recreate
    it).  ``numPartitions`` bounds the number of concurrent connections.
    """

    def __init__(self, url: str, properties: dict[str, str] | None = None, batch_size: int = 10_000,
                 connections: int = 8):
        self.url = url
        self.properties = dict(properties or {})
        self.batch_size = batch_size
        self.connections = connections

    def write(self, df: DataFrame, table: str, mode: str = "overwrite") -> None:
        (df.write.mode(mode)
         .option("truncate", "true")
         .option("batchsize", str(self.batch_size))
         .option("numPartitions", str(self.connections))
         .jdbc(self.url, table, properties=self.properties))

    def read(self, spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties=self.properties)

    def read_where(self, spark: SparkSession, table: str, columns: list[str], where: str) -> DataFrame:
        """Some columns of the rows matching a SQL condition; the database does the filtering."""
        query = f"SELECT {', '.join(columns)} FROM {table} WHERE {where}"
        return (spark.read.format("jdbc").option("url", self.url).option("query", query)
                .options(**self.properties).load())
