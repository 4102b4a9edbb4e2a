"""A folder of tables that are replaced by publishing new versions, never by overwriting."""

import uuid
from collections.abc import Mapping
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardmetrics.sources import files
from wardmetrics.sources.tables import TableFolder, is_write_complete, write_table


class Draft:
    """A set of new table versions that are invisible to readers until published."""

    def __init__(self, tables: "VersionedFolder") -> None:
        self._tables = tables
        self._versions: dict[str, str] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write an unpublished table version to a new folder and read it back."""
        version = f"{name}.{uuid.uuid4().hex}.parquet"
        written_df = write_table(df, f"{self._tables.folder}/{version}")
        self._versions[name] = version
        return written_df

    def adopt(self, name: str, folder: str, schema: StructType) -> DataFrame:
        """Like ``write``, but for data this job has just written to the same file system."""
        spark = self._tables.spark
        version = f"{name}.{uuid.uuid4().hex}.parquet"
        path = f"{self._tables.folder}/{version}"
        files.commit_table_folder(spark, folder, path)
        self._versions[name] = version
        return spark.read.schema(schema).parquet(path)

    def publish(self) -> None:
        """Atomically publish all tables in this draft, superseding their previous versions."""
        self._tables.switch_to(self._versions)


class VersionedFolder(TableFolder):
    """Tables whose current versions are tracked in numbered manifests, one per publish.

    An instance is pinned to the manifest it first read or last wrote, which gives it a consistent
    snapshot across tables. Only one job may write to a folder at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._manifests = f"{folder}/_manifests"
        self._switching = Lock()

    def _newest_manifest(self) -> tuple[int, dict[str, str]]:
        names = files.list_folder(self.spark, self._manifests)
        manifest_id = max(
            (int(n.partition(".")[0]) for n in names if n.endswith(".json")), default=0
        )
        path = f"{self._manifests}/{manifest_id}.json"
        return manifest_id, files.read_json(self.spark, path) if manifest_id else {}

    @cached_property
    def _versions(self) -> dict[str, str]:
        return self._newest_manifest()[1]

    def path(self, name: str) -> str:
        """Return the path of the table's published version."""
        version = self._versions.get(name)
        return f"{self.folder}/{version}" if version else super().path(name)

    def __getitem__(self, name: str) -> DataFrame:
        if not self.has(name):
            raise FileNotFoundError(
                f"{self.path(name)} is missing or was left unfinished"
            )
        return super().__getitem__(name)

    def draft(self) -> Draft:
        """Start a draft for replacing multiple tables atomically."""
        return Draft(self)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a new version of one table and return the written data."""
        draft = self.draft()
        written_df = draft.write(name, df)
        draft.publish()
        self._opened[name] = written_df
        return written_df

    def switch_to(self, versions: Mapping[str, str]) -> None:
        """Publish already written table versions by committing a new manifest."""
        with self._switching:
            manifest_id, manifest = self._newest_manifest()
            manifest |= versions
            files.publish_json(
                self.spark, f"{self._manifests}/{manifest_id + 1}.json", manifest
            )
            self._versions = manifest
        for name in versions:
            self._opened.pop(name, None)

    def superseded(self) -> list[str]:
        """List the folders of superseded and orphaned versions. Cleanup is left to the caller."""
        _, manifest = self._newest_manifest()
        return [
            f"{self.folder}/{version}"
            for version in files.list_folder(self.spark, self.folder)
            if version != manifest.get(version.partition(".")[0], version)
        ]

    def has(self, name: str) -> bool:
        """Return whether the table exists and was fully written."""
        return is_write_complete(self.spark, self.path(name))
