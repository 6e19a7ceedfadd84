"""A warehouse environment, with one namespace and folder per layer."""

import re
import threading
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from quotemill import paths
from quotemill.session import new_temp_path
from quotemill.warehouse.layout import DEFAULT_TICKER_BUCKETS, TableSpec
from quotemill.warehouse.table import Table

_CORES_PER_SANDBOX_BUCKET = 4


class Warehouse:
    """Tables named `<name>_<environment>_<layer>.<table>` under `<root>/<environment>/<layer>`.

    The environment applies to every layer, so a production build never reads development data.
    `ticker_buckets` applies only to new tables; existing tables keep their bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        environment: str = "dev",
        name: str = "market",
        ticker_buckets: int = DEFAULT_TICKER_BUCKETS,
    ):
        if ticker_buckets < 1:
            raise ValueError("a table needs at least one ticker bucket")
        for identifier in (environment, name):
            if not re.fullmatch(r"[a-z][a-z0-9_]*", identifier):
                raise ValueError(f"{identifier!r} cannot be part of a namespace name")
        self.spark = spark
        self.root = paths.qualify_path(spark, root)
        self.environment = environment
        self.name = name
        self.ticker_buckets = ticker_buckets
        self._ready_layers: set[str] = set()
        self._lock = threading.Lock()

    @classmethod
    def sandbox(cls, spark: SparkSession, environment: str = "dev") -> "Warehouse":
        """Create an empty scratch warehouse in the shared folder, sized to the cluster."""
        name = f"sandbox_{uuid.uuid4().hex[:12]}"
        num_buckets = max(
            spark.sparkContext.defaultParallelism // _CORES_PER_SANDBOX_BUCKET, 2
        )
        return cls(
            spark, new_temp_path(spark, "sandbox"), environment, name, num_buckets
        )

    def in_environment(self, environment: str) -> "Warehouse":
        """Return a warehouse with the same settings for another environment."""
        return Warehouse(
            self.spark, self.root, environment, self.name, self.ticker_buckets
        )

    def folder(self, *parts: str) -> str:
        """Build a path under this environment's folder."""
        return "/".join((self.root, self.environment, *parts))

    def namespace(self, layer: str) -> str:
        """Return the layer's namespace, creating it if it does not exist."""
        namespace = f"{self.name}_{self.environment}_{layer}"
        with self._lock:
            if layer not in self._ready_layers:
                self._create_namespace(namespace, self.folder(layer))
                self._ready_layers.add(layer)
        return namespace

    def table(self, spec: TableSpec) -> Table:
        """Return the table, creating it with its schema and defaults if it does not exist."""
        namespace = self.namespace(spec.layer)
        location = self.folder(spec.layer, spec.name)
        return Table(self.spark, spec, namespace, location, self.ticker_buckets)

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return its new contents."""
        table = self.table(spec)
        table.overwrite(df)
        return table.read()

    def publish_view(self, layer: str, name: str, query: str) -> str:
        """Create or replace a non-materialized catalog view and return its qualified name."""
        view = f"{self.namespace(layer)}.{name}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        return view

    def _create_namespace(self, namespace: str, folder: str) -> None:
        statement = f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION :folder"
        self.spark.sql(statement, args={"folder": folder})
        catalog_location = unquote(
            self.spark.catalog.getDatabase(namespace).locationUri
        )
        if paths.qualify_path(self.spark, catalog_location) != folder:
            raise ValueError(
                f"{namespace} already belongs to the warehouse at {catalog_location}"
            )
