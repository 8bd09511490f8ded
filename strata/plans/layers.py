"""Layers of tables that change together, so that readers never see half a load."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.schemas import ddl

#: For each table the runs whose rows count: the last that replaced its content, and those that added to it since.
CURRENT = """
CREATE VIEW IF NOT EXISTS {layer}.current_runs AS
SELECT table_name, collect_list(run) AS runs FROM (
    SELECT *, max(IF(replaces, published_at, NULL)) OVER (PARTITION BY table_name) AS since FROM (
        SELECT run, published_at, inline(tables) FROM {layer}.published))
WHERE since IS NULL OR published_at >= since GROUP BY table_name
"""


class Layer:
    """A namespace with ``tables`` (name to schema), in the session's warehouse folder.

    A load writes its rows into a folder of its own, the partition ``run`` of each
    ``<table>_runs``, and then one row into ``published``: this is the single step that
    makes the run visible, in all its tables at once. The views that readers use find
    the current runs through that row. A load that fails or stops earlier changes
    nothing, and loads that run at the same time don't disturb each other; the one
    that publishes last is current. Earlier runs stay as partitions until an operator
    drops them.

    ``hidden`` has columns of a table that are stored but not shown by its view, and
    ``partitions`` a column by which a table's runs are partitioned further.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        tables: dict[str, StructType],
        hidden: dict[str, list[str]] | None = None,
        partitions: dict[str, str] | None = None,
    ):
        self.spark, self.name, self.tables = spark, name, tables
        self.hidden, self.partitions = hidden or {}, partitions or {}
        self.folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"

    def create(self) -> "Layer":
        """Create what is absent of the namespace, its tables and views."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name}")
        self._declare("published", "published_at timestamp, tables array<struct<table_name:string,replaces:boolean>>", "run")
        self.spark.sql(CURRENT.format(layer=self.name))
        for table, schema in self.tables.items():
            by = ", ".join(["run", *filter(None, [self.partitions.get(table)])])
            self._declare(f"{table}_runs", ddl(schema, varchar=False), by)
            shown = ", ".join(f"`{c}`" for c in schema.names if c not in self.hidden.get(table, []))
            runs = f"(SELECT runs FROM {self.name}.current_runs WHERE table_name = '{table}')"
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.name}.{table} AS"
                f" SELECT {shown} FROM {self.name}.{table}_runs WHERE array_contains({runs}, run)"
            )
        return self

    def _declare(self, table: str, columns: str, by: str) -> None:
        if not self.spark.catalog.tableExists(f"{self.name}.{table}"):
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{table}")
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).mkdirs(folder)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name}.{table} ({columns}, run string)"
                f" USING parquet PARTITIONED BY ({by}) LOCATION '{self.folder}/{table}'"
            )
            # The folder may hold runs that this session's catalog doesn't know yet.
            self.spark.sql(f"ALTER TABLE {self.name}.{table} RECOVER PARTITIONS")

    def new_run(self) -> str:
        return f"{datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"

    def write(self, run: str, table: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the run's part of ``table`` and read them back."""
        schema, by = self.tables[table], self.partitions.get(table)
        path = f"{self.folder}/{table}_runs/run={run}"
        writer = rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in schema]).write
        (writer.partitionBy(by) if by else writer).parquet(path)
        if by:
            self.spark.sql(f"ALTER TABLE {self.name}.{table}_runs RECOVER PARTITIONS")
        else:
            self.spark.sql(f"ALTER TABLE {self.name}.{table}_runs ADD IF NOT EXISTS PARTITION (run = '{run}')")
        return self.written(run, table)

    def written(self, run: str, table: str) -> DataFrame:
        """The run's part of ``table``, published or not."""
        return self.spark.read.schema(self.tables[table]).parquet(f"{self.folder}/{table}_runs/run={run}")

    def publish(self, run: str, replaced: Iterable[str] = (), extended: Iterable[str] = ()) -> None:
        """Make the run's rows visible: all there is in ``replaced`` tables, more rows in ``extended`` ones."""
        tables = [(t, True) for t in replaced] + [(t, False) for t in extended]
        record = self.spark.createDataFrame(
            [(datetime.now(), tables)], "published_at timestamp, tables array<struct<table_name:string,replaces:boolean>>"
        )
        record.coalesce(1).write.parquet(f"{self.folder}/published/run={run}")
        self.spark.sql(f"ALTER TABLE {self.name}.published ADD IF NOT EXISTS PARTITION (run = '{run}')")

    def table(self, name: str) -> DataFrame:
        """The visible rows of a table, without hidden columns."""
        return self.spark.table(f"{self.name}.{name}")

    def stored(self, name: str) -> DataFrame:
        """The visible rows of a table as they are at this moment, with hidden columns.

        Later publishing doesn't change what this DataFrame reads."""
        runs = self.spark.table(f"{self.name}.current_runs").filter(f"table_name = '{name}'").first()
        paths = [f"{self.folder}/{name}_runs/run={r}" for r in runs.runs] if runs else []
        reader = self.spark.read.schema(self.tables[name])
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], self.tables[name])
