"""A warehouse with one directory per layer and table, optionally registered in the Spark catalog."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from smelthouse.sources.schemas import Columns
from smelthouse.storage.files import HadoopFileSystem
from smelthouse.storage.log import MetadataLog
from smelthouse.storage.scratch import scratch_folder
from smelthouse.storage.table import Table, TableNotFoundError, Version

TableReader = Callable[[str], DataFrame]

# Tables within each of these layers reference each other, so they share a log to allow atomic multi-table commits.
_LINKED_LAYERS = ("gold", "merged")


class Warehouse:
    """The tables stored under `location`.

    With a `catalog_prefix`, which may be empty, each layer is also a database named prefix + layer, and
    the layer loads maintain one view per table in it, so that plain SQL reads the current version. With
    `temporary_views`, the views are session-scoped instead, and are named prefix + layer + '_' + table.

    Both options are persisted in `settings` when the first view is created, so callers that open the warehouse
    by location alone also keep the views up to date.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        catalog_prefix: str | None = None,
        *,
        temporary_views: bool = False,
    ):
        self.spark = spark
        self.files = HadoopFileSystem(spark, location)
        self.location = self.files.absolute(location)
        self.settings = MetadataLog(spark, f"{self.location}/settings")
        if catalog_prefix is None:
            catalog_prefix, temporary_views = self.settings.read().get(
                "catalog", (None, temporary_views)
            )
        self.catalog_prefix = catalog_prefix
        self._temporary_views = temporary_views
        self._layer_logs = {
            layer: self._log(layer, f"{self.location}/{layer}")
            for layer in _LINKED_LAYERS
        }

    @classmethod
    def scratch(
        cls, spark: SparkSession, catalog_prefix: str | None = None
    ) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch space, with no persistent catalog entries."""
        return cls(
            spark,
            scratch_folder(spark, "warehouse"),
            catalog_prefix,
            temporary_views=True,
        )

    @classmethod
    def for_results(
        cls, spark: SparkSession, data_dir: str, target: str = ""
    ) -> "Warehouse":
        """Return a job's output warehouse: `target` if set, else `data_dir` if it has gold tables, else scratch."""
        if target:
            return cls(spark, target)
        source = cls(spark, data_dir)
        return source if source.live("gold") else cls.scratch(spark)

    def with_session_views(self) -> "Warehouse":
        """Return this warehouse if it has a catalog prefix, otherwise reopen it with uniquely named temporary views."""
        if self.catalog_prefix is not None:
            return self
        return Warehouse(
            self.spark,
            self.location,
            f"scratch_{uuid.uuid4().hex[:12]}_",
            temporary_views=True,
        )

    def path(self, layer: str, name: str) -> str:
        """Return the directory of a table, or of anything else stored by layer and name."""
        return f"{self.location}/{layer}/{name}"

    def table(self, layer: str, name: str, columns: Columns | None = None) -> Table:
        """Return a table, which need not exist yet. Writers declare its `columns`; readers can omit them."""
        log = self._layer_logs.get(layer) or self._log(layer, self.path(layer, name))
        return Table(self.spark, self.path(layer, name), columns, log, self.files)

    def tables(self) -> list[Table]:
        """List every table that has been written to, sorted by layer and name."""
        return [
            self.table(*folder.split("/")[-3:-1])
            for folder in self.files.matching(f"{self.location}/*/*/data")
        ]

    def reader(self, layer: str) -> TableReader:
        """Return a function that reads the current version of a table in `layer` by name."""
        return lambda name: self.table(layer, name).read()

    def live(self, layer: str) -> dict[str, Version]:
        """Return a consistent snapshot of the current versions of all tables in `gold` or `merged`."""
        return {
            name: Version(**version)
            for name, version in self._layer_logs[layer].read().items()
        }

    def together(self, layer: str) -> AbstractContextManager[None]:
        """Open a transaction on `gold` or `merged`. Its writes are isolated until they commit atomically on exit."""
        return self._layer_logs[layer].together()

    def sql_name(self, layer: str, name: str) -> str:
        """Return the quoted SQL identifier of a table or view."""
        if self.catalog_prefix is None:
            raise ValueError(
                "this warehouse has no catalog prefix, so SQL has no names for its tables"
            )
        database = self.catalog_prefix + layer
        return (
            f"`{database}_{name}`"
            if self._temporary_views
            else f"`{database}`.`{name}`"
        )

    def define_view(self, layer: str, name: str, query: str) -> None:
        """Create or replace a view, creating its database if needed."""
        view = self.sql_name(layer, name)
        self._remember_catalog()
        if self._temporary_views:
            self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {query}")
            return
        params = {"folder": f"{self.location}/{layer}"}
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.catalog_prefix}{layer}` LOCATION :folder",
            args=params,
        )
        # Replacing a view drops it first. ALTER keeps it available to readers throughout.
        self.spark.sql(
            f"{'ALTER' if self.spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
        )

    def define_views_together(self, layer: str, queries: Mapping[str, str]) -> None:
        """Define a set of views so that readers never see a partial update.

        The catalog updates one view at a time, so a single view, `_all`, unions all the queries and each named
        view selects its rows from it. Spark prunes the union branches that a query does not need.
        """

        def build_branch(name: str) -> str:
            exprs = (
                f"{'struct(*)' if other == name else 'NULL'} AS `{other}`"
                for other in queries
            )
            return f"SELECT '{name}' AS view_name, {', '.join(exprs)} FROM ({queries[name]})"

        self.define_view(layer, "_all", " UNION ALL ".join(map(build_branch, queries)))
        for name in queries:
            view_query = f"SELECT `{name}`.* FROM {self.sql_name(layer, '_all')} WHERE view_name = '{name}'"
            self.define_view(layer, name, view_query)

    def expose(self, layer: str, *names: str) -> None:
        """Register tables as catalog views that are refreshed on every new version."""
        self.settings.update(
            {
                f"exposed/{layer}/{name}": True
                for name in self._point_at_live(layer, names)
            }
        )

    def is_exposed(self, layer: str, name: str) -> bool:
        """Return whether the table has ever been registered with `expose`."""
        return f"exposed/{layer}/{name}" in self.settings.read()

    def _log(self, layer: str, folder: str) -> MetadataLog:
        return MetadataLog(
            self.spark, f"{folder}/versions", partial(self._follow, layer)
        )

    def _follow(self, layer: str, changed_tables: list[str]) -> None:
        if exposed := [name for name in changed_tables if self.is_exposed(layer, name)]:
            # Another process may have registered the tables since this one opened the warehouse.
            warehouse = (
                self
                if self.catalog_prefix is not None
                else Warehouse(self.spark, self.location)
            )
            warehouse._point_at_live(layer, exposed)

    def _point_at_live(self, layer: str, names: Iterable[str]) -> list[str]:
        is_linked = layer in _LINKED_LAYERS
        already_exposed = (
            [name for name in self.live(layer) if self.is_exposed(layer, name)]
            if is_linked
            else []
        )
        tables = {
            name: self.table(layer, name) for name in sorted({*names, *already_exposed})
        }
        for name, table in tables.items():
            if table.version() is None:
                raise TableNotFoundError(
                    f"{table.location} has no content for {self.sql_name(layer, name)} to show"
                )
        if is_linked:
            self.define_views_together(
                layer, {name: table.as_sql() for name, table in tables.items()}
            )
        else:
            for table in tables.values():
                self._define_table_view(layer, table)
        return list(tables)

    def _define_table_view(self, layer: str, table: Table) -> None:
        """Define a view over `table`. Temporary views carry the declared schema, avoiding inference on each query."""
        if self._temporary_views:
            table.read().createOrReplaceTempView(self.sql_name(layer, table.name))
            self._remember_catalog()
        else:
            self.define_view(layer, table.name, table.as_sql())

    def _remember_catalog(self) -> None:
        self.settings.update({"catalog": [self.catalog_prefix, self._temporary_views]})
