"""Stored tables that change together.

A set keeps its tables in folders that are never rewritten, and numbered
manifests that name the folder of each table.  A change writes the new
tables in full and then one manifest.  Creating that file is the moment at which
all of them change; a job that stops before leaves every table as it was.
Readers take their folders from one manifest, so they never see a new version
of one table beside the old version of another.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tessera.workspace import new_folder

_MANIFEST = re.compile(r"(\d{12})\.json\Z")


class TableSet:
    """The tables whose manifests lie in ``folder``, a folder that all executors reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, tables: Mapping[str, DataFrame]) -> TableSet:
        """A new set holding ``tables``, in a fresh shared folder."""
        created = cls(spark, new_folder(spark, "table_set"))
        created.replace(tables)
        return created

    def _files(self, path: str):
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place, place.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def version(self) -> int:
        """The number of the newest manifest; 0 for a set without any."""
        place, files = self._files(self.folder)
        if not files.exists(place):
            return 0
        found = (_MANIFEST.fullmatch(status.getPath().getName()) for status in files.listStatus(place))
        return max((int(m[1]) for m in found if m), default=0)

    def _manifest(self, version: int) -> dict[str, str]:
        if version == 0:
            return {}
        return json.loads(self.spark.read.text(f"{self.folder}/{version:012d}.json", wholetext=True).first()[0])

    def read(self, version: int | None = None) -> dict[str, DataFrame]:
        """All tables as of one version, by default the newest."""
        manifest = self._manifest(self.version() if version is None else version)
        return {name: self.spark.read.parquet(folder) for name, folder in manifest.items()}

    def replace(self, tables: Mapping[str, DataFrame]) -> int:
        """Write new versions of ``tables``, then switch to all of them at once; returns the version.

        Tables that aren't named stay as they are, and earlier versions stay
        readable.  If another job has changed the set in the meantime, nothing changes and an
        error is raised.
        """
        before = self.version()
        manifest = self._manifest(before)
        for name, table in tables.items():
            manifest[name] = new_folder(self.spark, name)
            table.write.mode("errorifexists").parquet(manifest[name])
        self._commit(before + 1, manifest)
        return before + 1

    def _commit(self, version: int, manifest: dict[str, str]) -> None:
        """Put the manifest in place under its final name, complete or not at all."""
        draft, files = self._files(f"{new_folder(self.spark, 'manifest')}.json")
        stream = files.create(draft, False)
        stream.write(bytearray(json.dumps(manifest).encode()))
        stream.close()
        final, _ = self._files(f"{self.folder}/{version:012d}.json")
        files.mkdirs(final.getParent())
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"another job has made version {version} of {self.folder}")
