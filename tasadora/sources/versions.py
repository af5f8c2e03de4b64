"""A table made of immutable folders, with one small file per version that names those in use.

A job writes new folders first and then publishes a version.  Readers open the
latest version's folders, so they see a table before or after a job, never
parts of both, and a table once opened stays as it was.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


class Versions:
    """The versions of one table: numbered files, each a map from a part's name to its folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.jvm = spark.sparkContext._jvm
        self.files = self._path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(name)

    def latest(self) -> int:
        """The number of the latest version; 0 if there is none."""
        if not self.files.exists(self._path(self.folder)):
            return 0
        names = [status.getPath().getName() for status in self.files.listStatus(self._path(self.folder))]
        return max((int(name) for name in names if name.isdigit()), default=0)

    def parts(self, version: int | None = None) -> dict[str, str]:
        """The folder of each part in a version, by default the latest."""
        version = self.latest() if version is None else version
        if not version:
            return {}
        stream = self.files.open(self._path(f"{self.folder}/{version}"))
        try:
            return json.loads(self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def publish(self, changes: dict[str, str | None]) -> int:
        """Make a new version from the latest one with some parts replaced, or left out where None.

        The file gets its number by a rename, which fails if another job took
        that number; the changes are then applied to that job's version.
        """
        while True:
            version = self.latest()
            parts = {name: folder for name, folder in (self.parts(version) | changes).items() if folder}
            draft = self._path(f"{self.folder}/draft-{self.jvm.java.util.UUID.randomUUID().toString()}")
            stream = self.files.create(draft)
            stream.write(bytearray(json.dumps(parts).encode()))
            stream.close()
            target = self._path(f"{self.folder}/{version + 1}")
            if not self.files.exists(target) and self.files.rename(draft, target):
                return version + 1
            self.files.delete(draft, False)
