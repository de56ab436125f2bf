"""The operational source database, behind one small interface with two back ends.

* ``JdbcSource`` reads a live database through Spark's JDBC data source: range-partitioned reads,
  pushed-down filters and column pruning, the catalog from ``information_schema`` and typed,
  batched appends.
* ``FolderSource`` reads an export of the same database: one Parquet table per source table in a
  folder (``<name>.parquet``, a file or a folder of files).  Its catalog is the folder listing
  plus the columns in each table's files.

Both give a ``catalog()`` of ``(table_name, column_name, ordinal)``, ``read(table, columns, where)``
and ``append(table, df)``.  The jobs take either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.plans.model import TABLES
from lakeward.sources import fs

CATALOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("ordinal", T.IntegerType(), False),
])


def _typed(found: T.StructType, declared: T.StructType) -> T.StructType:
    """The columns that a table really has, in its own order; the declared ones with their declared types."""
    types = {f.name: f.dataType for f in declared.fields}
    return T.StructType([T.StructField(f.name, types.get(f.name, f.dataType)) for f in found.fields])


class FolderSource:
    """A source database exported as one Parquet table per source table in a folder."""

    suffix = ".parquet"

    def __init__(self, spark: SparkSession, root: str, tables: Sequence[str] | None = None,
                 declared: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._only = tables
        self.declared = TABLES if declared is None else declared
        self._schemas: dict[str, T.StructType] = {}

    def tables(self) -> list[str]:
        """Source tables found in the folder (only those asked for, when a list was given)."""
        names = [n[: -len(self.suffix)] for n, _, _ in fs.list_dir(self.spark, self.root)
                 if n.endswith(self.suffix) and not n.startswith(("_", "."))]
        if self._only is not None:
            names = [n for n in names if n in self._only]
        return sorted(names)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}{self.suffix}"

    def schema(self, table: str) -> T.StructType:
        """Columns as the table's files hold them, those nobody declared included; files are opened once."""
        if table not in self._schemas:
            found = self.spark.read.parquet(self.path(table)).schema
            self._schemas[table] = _typed(found, self.declared[table].schema) if table in self.declared else found
        return self._schemas[table]

    def catalog(self) -> DataFrame:
        """``(table_name, column_name, ordinal)`` in the order of the files; no table rows are read."""
        rows = [(t, f.name, i + 1) for t in self.tables()
                for i, f in enumerate(self.schema(t).fields)]
        return self.spark.createDataFrame(rows, CATALOG_SCHEMA)

    def read(self, table: str, columns: list[str] | None = None,
             where: Column | str | None = None) -> DataFrame:
        """Reads a table with its declared types; ``columns`` and ``where`` reach the scan.

        A table without a file is an error: read as empty, it would empty the tables built from it.
        """
        path = self.path(table)
        if not fs.exists(self.spark, path):
            raise FileNotFoundError(f"source table {table} has no file at {path}")
        df = self.spark.read.schema(self.schema(table)).parquet(path)
        if where is not None:
            df = df.where(where)
        if columns:
            df = df.select(*columns)
        return df

    def append(self, table: str, df: DataFrame) -> None:
        """Appends rows to a table; the write commits as a whole through Spark's file commit."""
        if fs.exists(self.spark, self.path(table)):
            df = df.select(*self.schema(table).names)
        df.write.mode("append").parquet(self.path(table))


class JdbcSource:
    """A live source database read and written through Spark's JDBC data source.

    ``options`` carries ``url``, ``driver``, ``user``, ``password`` and the like; nothing is
    hard-coded.  ``fetchsize`` bounds executor memory per cursor; ``num_partitions`` splits each
    read into range queries over a numeric key.

    Split reads run one query (and transaction) per partition, so a table changing during the read
    can be seen inconsistently, and a failed append can leave part of its rows.  With
    ``single_transaction`` every read is one query and every append one partition and commit:
    consistent, at the price of one task per table.
    """

    def __init__(self, spark: SparkSession, options: dict, schema: str = "public",
                 num_partitions: int = 8, fetchsize: int = 10_000, declared: dict | None = None,
                 single_transaction: bool = False):
        self.spark = spark
        self.options = dict(options)
        self.schema_name = schema
        self.single_transaction = single_transaction
        self.only: Sequence[str] | None = None
        self.num_partitions = 1 if single_transaction else num_partitions
        self.fetchsize = fetchsize
        self.declared = TABLES if declared is None else declared

    def _reader(self):
        r = self.spark.read.format("jdbc").option("fetchsize", str(self.fetchsize))
        for k, v in self.options.items():
            r = r.option(k, v)
        return r

    def query(self, sql: str) -> DataFrame:
        """Runs a query in the source's own dialect and returns its rows as a DataFrame."""
        return self._reader().option("query", sql).load()

    def catalog(self) -> DataFrame:
        """Every relation of the schema (views included), or only those asked for, and its columns, in declared order."""
        sql = ("SELECT lower(table_name) AS table_name, column_name, "
               "CAST(ordinal_position AS INTEGER) AS ordinal FROM information_schema.columns "
               f"WHERE table_schema = '{self.schema_name}'")
        found = self.query(sql).select(
            F.col("table_name").cast("string"), F.col("column_name").cast("string"),
            F.col("ordinal").cast("int"))
        return found if self.only is None else found.where(F.col("table_name").isin(list(self.only)))

    def tables(self) -> list[str]:
        return sorted(r[0] for r in self.catalog().select("table_name").distinct().collect())

    def bounds(self, table: str, column: str) -> tuple[int | None, int | None]:
        row = self.query(f"SELECT min({column}) AS lo, max({column}) AS hi FROM {self.schema_name}.{table}").first()
        return row["lo"], row["hi"]

    def read(self, table: str, columns: list[str] | None = None,
             where: Column | str | None = None, partition_column: str | None = None) -> DataFrame:
        """Reads a table in ``num_partitions`` range queries over ``partition_column``.

        The partition column defaults to the table's first declared key.  Filters and column
        lists are pushed into the generated SQL by Spark; values are bound, never spliced.
        """
        reader = self._reader().option("dbtable", f"{self.schema_name}.{table}")
        key = partition_column
        if key is None and table in self.declared and self.declared[table].keys:
            key = self.declared[table].keys[0][0]
        if key is not None and self.num_partitions > 1:
            lo, hi = self.bounds(table, key)
            if lo is not None and hi is not None and hi > lo:
                reader = (reader.option("partitionColumn", key).option("lowerBound", str(lo))
                          .option("upperBound", str(hi + 1)).option("numPartitions", str(self.num_partitions)))
        df = reader.load()
        if table in self.declared:
            df = df.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in _typed(df.schema, self.declared[table].schema)])
        if where is not None:
            df = df.where(where)
        if columns:
            df = df.select(*columns)
        return df

    def append(self, table: str, df: DataFrame, batchsize: int = 1_000) -> None:
        """Appends rows with typed, batched inserts; each partition commits its own transaction."""
        if self.single_transaction:
            df = df.coalesce(1)
        w = df.write.format("jdbc").mode("append").option("dbtable", f"{self.schema_name}.{table}")
        w = w.option("batchsize", str(batchsize))
        for k, v in self.options.items():
            w = w.option(k, v)
        w.save()


def table_from_rows(spark: SparkSession, rows: list, schema: T.StructType | list[str]) -> DataFrame:
    """A small table from Python rows, for seed and lookup tables (never for extracting data).

    With a ``StructType`` the types are exactly those given; with a list of names the types are
    inferred from the values.
    """
    return spark.createDataFrame(rows, schema)
