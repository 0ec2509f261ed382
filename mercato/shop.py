"""The shop: one value holding the shop's tables as DataFrames.

Tables are read lazily with their declared schemas, so a report only scans the
files it uses, and Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from mercato import schema

EXTRA_TABLES = {"requests": schema.REQUESTS, "changes": schema.CHANGES}


class Shop:
    """The nine shop tables, plus the request queue and change feed when present.

    Attributes are the logical names: ``categories``, ``products``, ``customers``,
    ``sellers``, ``orders``, ``order_items``, ``inventory``, ``payments``,
    ``shippings``, ``requests`` and ``changes``.
    """

    def __init__(self, tables: Mapping[str, DataFrame] | None = None,
                 loader: Callable[[str], DataFrame] | None = None):
        self._tables: dict[str, DataFrame] = dict(tables or {})
        self._loader = loader
        self._derived: dict[str, DataFrame] = {}

    @classmethod
    def read(cls, spark: SparkSession, path: str, stored_names: Mapping[str, str] | None = None) -> Shop:
        """Shop over a folder holding one Parquet file (or folder) per table."""
        names = {**schema.STORED_NAMES, **(stored_names or {})}
        schemas = {**schema.TABLES, **EXTRA_TABLES}

        def load(name: str) -> DataFrame:
            stored = names.get(name, name)
            return spark.read.schema(schemas[name]).parquet(f"{path.rstrip('/')}/{stored}.parquet")

        return cls(loader=load)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._loader is None:
                raise KeyError(f"the shop has no table {name!r}")
            self._tables[name] = self._loader(name)
        return self._tables[name]

    def replace(self, **tables: DataFrame) -> Shop:
        """A shop with some tables swapped; the others are shared, derived tables are not."""
        out = Shop(self._tables, self._loader)
        out._tables.update(tables)
        return out

    def derived(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A table derived from this shop's tables, built once per shop."""
        if name not in self._derived:
            self._derived[name] = build()
        return self._derived[name]

    def keep_derived(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (for example a pinned copy) as the derived table ``name`` from now on."""
        self._derived[name] = df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in {**schema.TABLES, **EXTRA_TABLES}:
            raise AttributeError(name)
        return self.table(name)

    def register_views(self, names: tuple[str, ...] | None = None) -> None:
        """Register the tables as temporary views, orders under its stored name too."""
        for name in names or tuple(schema.TABLES):
            df = self.table(name)
            df.createOrReplaceTempView(name)
            stored = schema.STORED_NAMES.get(name)
            if stored:
                df.createOrReplaceTempView(stored)
