"""Storage layout for warehouse layers and reports, and Spark catalog registration."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wardmetrics.sources import files
from wardmetrics.sources.scratch import scratch_folder
from wardmetrics.sources.tables import TableFolder
from wardmetrics.sources.versions import VersionedFolder

RAW = "raw"
ACCEPTED = "accepted"
QUARANTINE = "quarantine"
REFERENCE = "reference"
STAGING = "staging"
INTERMEDIATE = "intermediate"
MARTS = "marts"


class JobFailedError(RuntimeError):
    """Raised when a job completes and writes its report, but the data fails validation."""


class Layer(VersionedFolder):
    """A warehouse layer: a folder of versioned tables with a catalog namespace for SQL access."""

    def __init__(self, spark: SparkSession, folder: str, namespace: str) -> None:
        super().__init__(spark, folder)
        self._namespace = f"`{namespace}`"

    def switch_to(self, versions: Mapping[str, str]) -> None:
        """Publish the given table versions, then update any existing catalog entries for them."""
        super().switch_to(versions)
        for name in versions:
            if self.spark.catalog.tableExists(self.catalog_name(name)):
                self.expose_table(name)

    def catalog_name(self, name: str) -> str:
        """Return the qualified SQL name of a relation in this layer."""
        return f"{self._namespace}.`{name}`"

    def expose_table(self, name: str, stored_in: TableFolder | None = None) -> None:
        """Register a stored table in the catalog as an external table."""
        source = stored_in or self
        self._ensure_namespace()
        catalog = self.spark.catalog
        qualified_name = self.catalog_name(name)
        # Dropping a managed table would delete its data, so a name conflict with one is an error.
        if (
            catalog.tableExists(qualified_name)
            and catalog.getTable(qualified_name).tableType == "EXTERNAL"
        ):
            self.spark.sql(f"DROP TABLE {qualified_name}")
        catalog.createTable(
            qualified_name,
            path=files.qualify_path(self.spark, source.path(name)),
            source="parquet",
            schema=source[name].schema,
        )

    def expose_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a catalog view and return it as a DataFrame."""
        self._ensure_namespace()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.catalog_name(name)} AS {query}")
        return self.spark.table(self.catalog_name(name))

    def _ensure_namespace(self) -> None:
        statement = f"CREATE NAMESPACE IF NOT EXISTS {self._namespace} LOCATION :folder"
        self.spark.sql(statement, args={"folder": self.folder})


class Warehouse:
    """A warehouse stored under the ``root`` folder.

    Catalog namespaces are named after the layers, as in ``marts.quality_measures``. Set a namespace
    ``prefix`` when multiple warehouses share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._layers = {
            name: Layer(spark, f"{self.root}/{name}", prefix + name)
            for name in (
                RAW,
                ACCEPTED,
                QUARANTINE,
                REFERENCE,
                STAGING,
                INTERMEDIATE,
                MARTS,
            )
        }

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch storage with a unique namespace prefix."""
        root = scratch_folder(spark, "warehouse")
        return cls(spark, root, prefix=f"{root.rpartition('/')[2]}_")

    def __getitem__(self, layer: str) -> Layer:
        return self._layers[layer]

    def _report_path(self, name: str) -> str:
        return f"{self.root}/reports/{name}.json"

    def write_report(self, name: str, report: Any) -> None:
        """Write a JSON report, overwriting any existing report with the same name."""
        files.write_json(self.spark, self._report_path(name), report)

    def read_report(self, name: str) -> Any:
        """Read a JSON report, or return None if it does not exist."""
        path = self._report_path(name)
        return (
            files.read_json(self.spark, path)
            if files.exists(self.spark, path)
            else None
        )
