"""Atomic commits of multiple outputs on plain file storage.

A job writes its outputs to a new directory, then creates an empty marker file with the same name
under ``_commits``. Readers only see directories that have a marker, so partial writes are never
visible, and no step needs an atomic rename, which object stores lack::

    <root>/_commits/00000/00000000-5f1c09aa
    <root>/00000000-5f1c09aa/<output>/part-*

Each root supports a single writer at a time. This module never deletes data; expiring old
directories is left to the storage retention policy.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice
from urllib.parse import urlencode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from repocensus import storage
from repocensus.sinks.tables import write_table

_COMPACTED_SUFFIX = "-compacted"
# Shard the markers so finding the latest commit takes two small listings, even after years of
# streaming.
_MARKERS_PER_FOLDER = 1000


@dataclass(frozen=True)
class Commit:
    """A directory of outputs that are published together."""

    root: str
    name: str

    @property
    def number(self) -> int:
        return int(self.name.partition("-")[0])

    @property
    def is_compacted(self) -> bool:
        """Whether this commit compacts all earlier ones, so ``read_all`` can start from it."""
        return self.name.endswith(_COMPACTED_SUFFIX)

    def path(self, output: str) -> str:
        return f"{self.root}/{self.name}/{output}"

    def write(self, output: str, df: DataFrame) -> DataFrame:
        """Write one output as a table and return a DataFrame that reads from it."""
        return write_table(df, self.path(output))


@dataclass(frozen=True)
class CommitFolder:
    """The log of sequentially numbered commits under ``root``."""

    spark: SparkSession
    root: str

    def commits(self) -> list[Commit]:
        """Return the published commits, oldest first, starting at the latest compacted one."""
        commits = []
        for commit in self._newest_first():
            commits.append(commit)
            if commit.is_compacted:
                break
        return commits[::-1]

    def latest(self) -> Commit | None:
        """Return the latest published commit, if any."""
        return next(self._newest_first(), None)

    def next_number(self) -> int:
        """Return the next commit number, starting at 0."""
        return next((commit.number + 1 for commit in self._newest_first()), 0)

    def read_latest(self, output: str, schema: StructType | str) -> DataFrame:
        """Read a snapshot output from the latest commit. Empty before the first commit."""
        return self._read(list(islice(self._newest_first(), 1)), output, schema)

    def read_all(self, output: str, schema: StructType | str) -> DataFrame:
        """Read an append-only output across commits. Empty before the first commit."""
        return self._read(self.commits(), output, schema)

    def hold_to(self, settings: Mapping[str, object]) -> None:
        """Record the ``settings`` that all commits must share, or raise if they have changed.

        They are encoded in a directory name to make the write atomic, so keep them few and short.
        """
        settings_dir = f"{self.root}/_settings"
        encoded = urlencode(sorted(settings.items()))
        recorded = storage.list_names(self.spark, settings_dir)
        if not recorded:
            storage.make_folder(self.spark, f"{settings_dir}/{encoded}")
        elif recorded != [encoded]:
            raise ValueError(
                f"{self.root} began with {recorded[0]} and cannot go on with {encoded}"
            )

    @contextmanager
    def commit(self, *, compacted: bool = False) -> Iterator[Commit]:
        """Start the next commit and publish it if the block exits without an exception."""
        number = self.next_number()
        name = f"{number:08d}-{uuid.uuid4().hex[:8]}{_COMPACTED_SUFFIX if compacted else ''}"
        yield Commit(self.root, name)
        if self.next_number() != number:
            raise RuntimeError(
                f"Another job has committed to {self.root} in the meantime"
            )
        shard_dir = f"{self.root}/_commits/{number // _MARKERS_PER_FOLDER:05d}"
        storage.touch(self.spark, f"{shard_dir}/{name}")

    def _newest_first(self) -> Iterator[Commit]:
        markers_dir = f"{self.root}/_commits"
        for shard in reversed(storage.list_names(self.spark, markers_dir)):
            for name in reversed(
                storage.list_names(self.spark, f"{markers_dir}/{shard}")
            ):
                yield Commit(self.root, name)

    def _read(
        self, commits: list[Commit], output: str, schema: StructType | str
    ) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(
            *(commit.path(output) for commit in commits)
        )
        return df if commits else df.limit(0)
