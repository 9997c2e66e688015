"""Stored tables on plain Parquet, registered in the session catalog.

* Replacing a table writes the new content to a fresh version folder first
  and then points the catalog table at it with ``ALTER TABLE ... SET
  LOCATION``: a failed write leaves the old content in place, and readers
  never see a half-written table.
* The fact table is partitioned by sale month. Each load adds its rows to it and
  then notes, in a small table beside it, that these are the rows in place of the
  source files it delivered. Nothing stored is rewritten, so a daily load costs what
  it delivers, and the number of folders doesn't grow with that of source files.
* Superseded versions of whole tables stay on storage until a retention job
  removes them. Replaced rows of source files stay in the fact table's files, unseen;
  storing the rows in place as a new table leaves them behind.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martloom.functions.dates import month_bucket
from martloom.operators.joins import bounded_broadcast, delete_by_keys, rows_with_keys
from martloom.schemas import FACT_COLUMNS, SALES_FACT, conform
from martloom.session import cut_lineage

MONTH, SOURCE = "mes_vendas", "csv_file"
# The load that brought a row: NULL for rows stored at first and rows without a source file.
LOAD = "load_id"
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def source_partition(csv_file: F.Column) -> F.Column:
    """Folder name for a source file: its SHA-256, so of one length for any name; NULL stays NULL."""
    return F.concat(F.lit("s_"), F.sha2(csv_file, 256))


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return _sql_string(str(value))


def _same_columns(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType.simpleString()) for f in a.fields] == [
        (f.name, f.dataType.simpleString()) for f in b.fields
    ]


def _column_ddl(schema: T.StructType) -> str:
    parts = []
    for f in schema.fields:
        ddl = f"`{f.name}` {f.dataType.simpleString()}"
        if f.metadata.get("comment"):
            ddl += f" COMMENT {_sql_string(f.metadata['comment'])}"
        parts.append(ddl)
    return ", ".join(parts)


class Warehouse:
    """A database of stored tables whose files live under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"mart_{uuid.uuid4().hex[:10]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_sql_string(self.root + '/_db')}")

    # -- naming -----------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def _new_folder(self, name: str, kind: str) -> str:
        return f"{self.root}/{name}/{kind}-{uuid.uuid4().hex[:12]}"

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    # -- declaring tables ----------------------------------------------------
    def create_table(self, name: str, schema: T.StructType) -> DataFrame:
        """Declare an empty table with ``schema`` (column descriptions kept as comments)."""
        folder = self._new_folder(name, "v")
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({_column_ddl(schema)}) USING parquet "
            f"LOCATION {_sql_string(folder)}"
        )
        return self.table(name)

    def clone_schema(self, name: str, source: str) -> DataFrame:
        """Create or replace ``name`` as an empty table with the columns of table ``source``."""
        return self.replace(name, self.table(source).limit(0))

    # -- whole-table replacement ------------------------------------------
    def replace(self, name: str, df: DataFrame, schema: T.StructType | None = None) -> DataFrame:
        """Replace every row of table ``name`` with ``df``, keeping the declared ``schema``."""
        if schema is not None:
            df = conform(df, schema)
        folder = self._new_folder(name, "v")
        df.write.parquet(folder)
        self._point(name, df.schema, folder)
        return self.table(name)

    def replace_many(self, tables: dict[str, tuple[DataFrame, T.StructType | None]]) -> None:
        """Compute and write every new version first, then swap all locations."""
        written = {}
        for name, (df, schema) in tables.items():
            if schema is not None:
                df = conform(df, schema)
            folder = self._new_folder(name, "v")
            df.write.parquet(folder)
            written[name] = (df.schema, folder)
        for name, (schema, folder) in written.items():
            self._point(name, schema, folder)

    def _point(self, name: str, schema: T.StructType, folder: str) -> None:
        """Point table ``name`` at ``folder``; a changed schema re-declares the table.

        Dropping an external table removes only its catalog entry, never files.
        """
        q = self.qualified(name)
        if self.exists(name) and _same_columns(self.table(name).schema, schema):
            self.spark.sql(f"ALTER TABLE {q} SET LOCATION {_sql_string(folder)}")
            self.spark.sql(f"REFRESH TABLE {q}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {q}")
            self.spark.sql(
                f"CREATE TABLE {q} ({_column_ddl(schema)}) USING parquet LOCATION {_sql_string(folder)}"
            )

    # -- appends ------------------------------------------------------------
    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to table ``name`` (matched by column name), creating it if needed."""
        if not self.exists(name):
            folder = self._new_folder(name, "v")
            self.spark.sql(
                f"CREATE TABLE {self.qualified(name)} ({_column_ddl(df.schema)}) USING parquet "
                f"LOCATION {_sql_string(folder)}"
            )
        target = self.table(name)
        df.select(*target.columns).write.insertInto(self.qualified(name))
        return self.table(name)

    # -- partitioned tables ----------------------------------------------------
    def create_partitioned(self, name: str, df: DataFrame, partitions: list[str]) -> DataFrame:
        """Store ``df`` as a table partitioned by ``partitions`` (kept as the last columns).

        REBALANCE lets adaptive execution split an oversized partition and
        merge small ones without an extra pass over the (large) input.
        """
        folder = self._new_folder(name, "base")
        df.hint("rebalance", *partitions).write.partitionBy(*partitions).parquet(folder)
        data = [f for f in df.schema.fields if f.name not in partitions]
        parts = [df.schema[c] for c in partitions]
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({_column_ddl(T.StructType(data + parts))}) USING parquet "
            f"PARTITIONED BY ({', '.join(partitions)}) LOCATION {_sql_string(folder)}"
        )
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")
        return self.table(name)

    # -- tables replaced by source file ----------------------------------------
    def create_by_source(self, name: str, rows: DataFrame) -> DataFrame:
        """Store ``rows`` by sale month as a table in which loads replace whole source files (``csv_file``)."""
        data = [c for c in rows.columns if c != MONTH]
        self.create_partitioned(name, rows.select(*data, F.lit(None).cast("string").alias(LOAD), MONTH), [MONTH])
        self.replace(_loads(name), self.spark.createDataFrame([], f"{SOURCE} string, {LOAD} string"))
        return self.rows_in_place(name)

    def rows_in_place(self, name: str) -> DataFrame:
        """The rows of a table stored by :meth:`create_by_source` that no later load has replaced."""
        loads = self.table(_loads(name)).select(F.col(SOURCE).alias("_source"), F.col(LOAD).alias("_in_place"))
        rows = self.table(name).join(bounded_broadcast(loads), F.col(SOURCE) == F.col("_source"), "left")
        return rows.filter(F.col(LOAD).eqNullSafe(F.col("_in_place"))).drop("_source", "_in_place", LOAD)

    def replace_by_source(self, name: str, rows: DataFrame, emptied: DataFrame | None = None) -> list[tuple]:
        """Make ``rows`` the whole content of every source file they hold; append rows without a source file.

        Source files in ``emptied`` lose all their rows. The new rows stay unseen until
        the table of loads names them, which happens in one step, so a load that fails
        changes nothing. A re-run with the same rows gives the same table. Load
        a table from one job at a time. ``rows`` are read several times, so hand over stored
        ones. Returns the (month, source file) pairs that were stored and are no longer covered.
        """
        sources = rows.select(SOURCE) if emptied is None else rows.select(SOURCE).unionByName(emptied.select(SOURCE))
        keys = cut_lineage(sources.filter(F.col(SOURCE).isNotNull()).distinct())
        held = rows_with_keys(self.rows_in_place(name).select(MONTH, SOURCE), keys, SOURCE).distinct()
        covered = rows.select(F.col(MONTH).alias("_month"), F.col(SOURCE).alias("_source")).distinct()
        same = F.col(MONTH).eqNullSafe(F.col("_month")) & (F.col(SOURCE) == F.col("_source"))
        stale = [tuple(r) for r in held.join(covered, same, "left_anti").collect()]

        load = uuid.uuid4().hex
        self._insert(name, rows.filter(F.col(SOURCE).isNotNull()).withColumn(LOAD, F.lit(load)))
        others = delete_by_keys(self.table(_loads(name)), keys, SOURCE)
        self.replace(_loads(name), others.unionByName(keys.withColumn(LOAD, F.lit(load))))
        unnamed = rows.filter(F.col(SOURCE).isNull())
        if not unnamed.isEmpty():
            self._insert(name, unnamed.withColumn(LOAD, F.lit(None).cast("string")))
        return stale

    def _insert(self, name: str, rows: DataFrame) -> None:
        rows.select(*self.table(name).columns).hint("rebalance", MONTH).write.insertInto(self.qualified(name))
        # The rows may come from another session, such as a stream's own.
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")

    def refresh_partitions(self, name: str, rows: DataFrame, partition: str, touched: DataFrame) -> None:
        """Make ``rows`` the whole content of the partitions listed in ``touched``; others keep their files."""
        rows = cut_lineage(rows.select(*self.table(name).columns))
        self._overwrite(name, rows, [partition])
        filled = rows.select(F.col(partition).alias("_filled")).distinct()
        emptied = touched.join(filled, F.col(partition).eqNullSafe(F.col("_filled")), "left_anti").select(partition)
        self._drop(name, [partition], [tuple(r) for r in emptied.collect()])

    def _overwrite(self, name: str, rows: DataFrame, partitions: list[str]) -> None:
        """Replace the partitions that ``rows`` fall in, in one job that changes nothing if it fails.

        Range partitioning on the partition columns gives each task a contiguous run of
        partitions, so each partition gets one file.
        """
        session = rows.sparkSession
        n = int(session.conf.get("spark.sql.shuffle.partitions"))
        ordered = rows.repartitionByRange(n, *partitions)
        before = session.conf.get(OVERWRITE_MODE)
        session.conf.set(OVERWRITE_MODE, "dynamic")
        try:
            ordered.write.mode("overwrite").insertInto(self.qualified(name))
        finally:
            session.conf.set(OVERWRITE_MODE, before)

    def _drop(self, name: str, partitions: list[str], values: list[tuple]) -> None:
        def spec(part):
            return "PARTITION (" + ", ".join(f"{c}={_sql_literal(v)}" for c, v in zip(partitions, part)) + ")"

        if values:
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS " + ", ".join(map(spec, values)))
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")

    # -- the month-partitioned fact table ---------------------------------
    def create_fact(self, name: str, fact: DataFrame) -> DataFrame:
        """Store ``fact`` partitioned by sale month, with column descriptions."""
        self.create_by_source(name, _fact_rows(fact))
        return self.fact(name)

    def fact(self, name: str) -> DataFrame:
        """The fact table's seven columns; filters on the sale month prune partitions."""
        return self.fact_with_month(name).select(*FACT_COLUMNS)

    def fact_with_month(self, name: str) -> DataFrame:
        return self.rows_in_place(name)

    def replace_sources(self, name: str, rows: DataFrame, emptied: DataFrame | None = None) -> list[tuple]:
        """Make the fact rows ``rows`` the whole content of their source files; see :meth:`replace_by_source`."""
        return self.replace_by_source(name, cut_lineage(_fact_rows(rows)), emptied)


def _loads(name: str) -> str:
    """The table that names the load in place for each replaced source file of table ``name``."""
    return f"{name}_loads"


def _fact_rows(fact: DataFrame) -> DataFrame:
    """Fact rows with their partition column, the sale month."""
    month = month_bucket("data_venda").alias(MONTH, metadata={"comment": "First day of the sale month"})
    return conform(fact, SALES_FACT).select(*FACT_COLUMNS, month)
