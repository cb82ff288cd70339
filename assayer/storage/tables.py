"""Parquet tables with atomic, idempotent writes, so jobs can be safely retried or rerun.

Spark's ``append`` duplicates rows when a job is rerun, and ``overwrite`` deletes the old data
before the new data is complete. Here each load is written to its own directory and is then
committed by creating an empty marker file::

    <table>/commit=<number>-<attempt>/part-....parquet
    <table>/_commits/<number>-<first>-<attempt>-<load id>

A partial write leaves no marker and is never read. Data files are never modified or deleted, so
writes do not affect concurrent readers. When a load is replaced or compacted, its marker is
archived in ``_loads``, where it can be looked up by load id without listing every marker. Only one
writer per table is supported at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assayer.errors import NotFoundError
from assayer.storage import files

Transform = Callable[[DataFrame], DataFrame]


class _Commit(NamedTuple):
    """A completed write that supersedes any earlier commits numbered ``first`` or higher."""

    number: int
    first: int
    attempt: str
    load_id: str

    @classmethod
    def parse(cls, name: str) -> _Commit:
        number, first, attempt, load_id = name.split("-", 3)
        return cls(int(number), int(first), attempt, unquote(load_id))

    @property
    def name(self) -> str:
        return (
            f"{self.number}-{self.first}-{self.attempt}-{quote(self.load_id, safe='')}"
        )

    @property
    def loads(self) -> int:
        return self.number - self.first + 1


@dataclass
class Table:
    """A Parquet table that commits each load atomically and at most once.

    ``arrange`` sets the data layout before a write and may add the ``partition_by`` columns.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    arrange: Transform | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return bool(self._commits())

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append rows, skipping the write if ``load_id`` is already committed."""
        commits = self._commits()
        if not self._find_load(commits, load_id):
            self._commit(commits, df, load_id)

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table. Readers see the old rows until the write commits."""
        self._commit(self._commits(), df, None, first=1)

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the table yet."""
        if not self.exists():
            return df
        return df.join(self.read().select(*keys), list(keys), "left_anti")

    def folders(self, load_id: str | None = None) -> list[str]:
        """Return the data directories of the current snapshot, or of the given load."""
        if load_id is None:
            commits = _get_active_commits(self._commits())
        else:
            commits = self._find_load(self._commits(), load_id)
        if not commits:
            raise NotFoundError(f"Nothing has been stored in {self.path}")
        return list(map(self._folder, commits))

    def read(self, load_id: str | None = None) -> DataFrame:
        """Read the current snapshot, or the rows written by the given load."""
        return self._load(self.folders(load_id))

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/commit={commit.number}-{commit.attempt}"

    def _schema(self, data_dirs: list[str]) -> StructType:
        schema_json = files.read_text(self.spark, f"{data_dirs[-1]}/_schema.json")
        return StructType.fromJson(json.loads(schema_json))

    def _load(self, data_dirs: list[str]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path).schema(
            self._schema(data_dirs)
        )
        return reader.parquet(*data_dirs).drop("commit")

    def _commits(self) -> list[_Commit]:
        return sorted(
            map(_Commit.parse, files.list_names(self.spark, f"{self.path}/_commits"))
        )

    def _past_load(self, load_id: str) -> str:
        return f"{self.path}/_loads/load-{quote(load_id, safe='')}"

    def _find_load(self, commits: list[_Commit], load_id: str | None) -> list[_Commit]:
        if load_id is None:
            return []
        archived = map(
            _Commit.parse, files.list_names(self.spark, self._past_load(load_id))
        )
        return [commit for commit in commits if commit.load_id == load_id] or list(
            archived
        )

    def _commit(
        self,
        commits: list[_Commit],
        df: DataFrame,
        load_id: str | None,
        first: int | None = None,
    ) -> None:
        attempt = uuid.uuid4().hex[:12]
        number = commits[-1].number + 1 if commits else 1
        commit = _Commit(
            number, first or number, attempt, attempt if load_id is None else load_id
        )
        data_dir = self._folder(commit)
        df = self.arrange(df) if self.arrange else df
        df.write.options(**self.options).partitionBy(*self.partition_by).parquet(
            data_dir
        )
        files.write_text(self.spark, f"{data_dir}/_schema.json", df.schema.json())
        files.write_text(self.spark, f"{self.path}/_commits/{commit.name}", "")
        for stale in set(commits) - set(_get_active_commits([*commits, commit])):
            target = self._past_load(stale.load_id)
            files.make_folder(self.spark, target)
            files.rename(
                self.spark,
                f"{self.path}/_commits/{stale.name}",
                f"{target}/{stale.name}",
            )


def _get_active_commits(commits: Sequence[_Commit]) -> list[_Commit]:
    """Return the commits that have not been superseded by a later commit."""
    active = []
    for commit in commits:
        while active and active[-1].number >= commit.first:
            active.pop()
        active.append(commit)
    return active


class UpsertTable(Table):
    """A merge-on-read table that supports upserts and exposes one row per key.

    ``merge`` reduces rows to one per key, for example by taking the latest row or summing partial
    counts. Its result must not depend on how the rows are batched. This lets an upsert write only
    its own rows, leaving ``read_merged`` to merge the loads.

    Compaction is tiered: every ``fan_in`` loads are compacted into one commit, as are every
    ``fan_in`` commits of a tier. Reads scan few directories, and upserts rarely rewrite old rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Transform,
        fan_in: int = 8,
        **table_kwargs,
    ) -> None:
        super().__init__(spark, path, **table_kwargs)
        self._merge, self._fan_in = merge, fan_in

    def upsert(self, df: DataFrame, load_id: str | None = None) -> None:
        """Upsert rows unless ``load_id`` is already committed. ``df`` must have unique keys."""
        commits = self._commits()
        if self._find_load(commits, load_id):
            return
        if to_compact := self._due_for_folding(commits):
            existing_df = self._load(list(map(self._folder, to_compact))).select(
                *df.columns
            )
            df = self._merge(existing_df.unionByName(df))
        self._commit(
            commits, df, load_id, first=to_compact[0].first if to_compact else None
        )

    def read_merged(self, pre_merge: Transform = lambda df: df) -> DataFrame:
        """Return one row per key. ``pre_merge`` can prune the data before the shuffle."""
        data_dirs = self.folders()
        df = pre_merge(self._load(data_dirs))
        return df if len(data_dirs) == 1 else self._merge(df)

    def _due_for_folding(self, commits: list[_Commit]) -> list[_Commit]:
        """Return the latest commits that are due to be compacted with the next load."""
        active = _get_active_commits(commits)
        num_peers = self._fan_in - 1
        loads_per_commit = 1
        start = len(active)
        while (
            start >= num_peers > 0
            and active[start - num_peers].loads <= loads_per_commit
        ):
            start = start - num_peers
            loads_per_commit = loads_per_commit * self._fan_in
        return active[start:]
