"""A table kept as numbered, immutable versions on a shared file system.

Upserts (the policy status table, the customer summary) write a complete
new version next to the old one and readers take the highest version
whose write finished (``_SUCCESS``).  A failed or repeated write never
leaves a half-updated table behind: the previous version stays current
until the new one is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assura.sources.store import _hadoop_path, is_complete


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.made: list[int] = []

    def versions(self) -> list[int]:
        path, fs = _hadoop_path(self.spark, self.root)
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("version=") and name[8:].isdigit():
                if is_complete(self.spark, f"{self.root}/{name}"):
                    out.append(int(name[8:]))
        return sorted(out)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.current_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.root}/version={version}")

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as the next version (or as ``version``, replacing it) and return its number."""
        if version is None:
            current = self.current_version()
            version = 0 if current is None else current + 1
        df.write.mode("overwrite").parquet(f"{self.root}/version={version}")
        return version

    def advance(self, df: DataFrame, version: int) -> None:
        """Write ``version`` and remove what this object wrote before the version in front of it.

        That one stays, as readers may still be at it and a repeated step may start from it.
        """
        self.write(df, version)
        self.made.append(version)
        for old in self.made[:-2]:
            path, fs = _hadoop_path(self.spark, f"{self.root}/version={old}")
            fs.delete(path, True)
        self.made = self.made[-2:]
