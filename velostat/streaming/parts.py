"""Stream output as parts that become visible together.

A table is a folder of parts, each written once to a folder of its own, and a
list of the visible ones for every version.  A version appears in a single
rename, so a reader sees all of a micro-batch or none of it, and parts can be
replaced by merged or corrected ones without a moment in which rows are doubled
or missing.  A version remembers the last micro-batch in it, so a replayed one
is left out.  Parts of failed attempts are never listed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

#: Parts of one size that are merged into one of the next size, so each row is rewritten a logarithmic number of times.
MERGE_AT = 12


@dataclass(frozen=True)
class Version:
    """The visible parts by kind (paths below the table, oldest first), and the last micro-batch in them."""

    number: int = 0
    batch: int = -1
    parts: dict[str, list[str]] = field(default_factory=dict)

    def of(self, kind: str) -> list[str]:
        return self.parts.get(kind, [])


class PartTable:
    """A table of parts at ``path``; one stream writes it, any number of jobs read it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _fs(self, path: str):
        p = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def latest(self) -> Version:
        """The newest version; an empty one if nothing was published yet."""
        folder, fs = self._fs(f"{self.path}/versions")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        newest = max((n for n in names if n.endswith(".json")), default=None)
        if newest is None:
            return Version()
        return Version(**json.loads(self.spark.read.text(f"{self.path}/versions/{newest}", wholetext=True).first()[0]))

    def write(self, rows: DataFrame, kind: str, size: int = 0, partition_by: tuple[str, ...] = ()) -> str:
        """Write a part that nobody sees until it is published; returns its name."""
        name = f"{kind}/part={size}-{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(f"{self.path}/{name}")
        return name

    def publish(self, current: Version, batch: int, parts: dict[str, list[str]]) -> Version:
        """Make ``parts`` the visible ones, in place of those of ``current``; fails if another version came first."""
        version = Version(current.number + 1, batch, parts)
        target, fs = self._fs(f"{self.path}/versions/{version.number:012d}.json")
        draft, _ = self._fs(f"{self.path}/drafts/{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(version.__dict__).encode()))
        out.close()
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"{self.path} was changed by another writer")
        return version

    def read(self, version: Version, kind: str, schema: str) -> DataFrame:
        """All rows of the visible parts of one kind."""
        names, empty = version.of(kind), self.spark.createDataFrame([], schema)
        if not names:
            return empty
        rows = self.spark.read.schema(schema).option("basePath", f"{self.path}/{kind}").parquet(*[f"{self.path}/{n}" for n in names])
        return rows.select(*empty.columns)

    def merged(self, version: Version, kind: str, schema: str, merge: Callable[[DataFrame], DataFrame], partition_by: tuple[str, ...] = ()) -> list[str]:
        """The parts of one kind after merging runs of equally small ones; ``merge`` drops rows that are out of date."""
        names, size = list(version.of(kind)), 0
        while len(small := [n for n in names if n.startswith(f"{kind}/part={size}-")]) >= MERGE_AT:
            rows = merge(self.read(Version(parts={kind: small}), kind, schema))
            names = [n for n in names if n not in small] + [self.write(rows, kind, size + 1, partition_by)]
            size += 1
        return names
