"""Parquet tables with atomic updates.

Overwriting Parquet in place leaves a mix of old and new files if a job is interrupted. A
``Table`` therefore writes each update to a new folder and then publishes it by adding one small
commit file, which maps each partition name to its folder::

    data/<id>/part=2022-07/*.parquet
    _commits/00000002.json

Small changes can be written as a patch to avoid rewriting partitions. Patches are merged on read
by key until a later rewrite compacts them into the partitions.

Files are never deleted, so concurrent readers are unaffected. A table supports one writer at a time.
"""

from __future__ import annotations

import bisect
import json
import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallycast.operators.matching import anti_join
from tallycast.storage.folder import Folder

log = logging.getLogger(__name__)

DEFAULT_PARTITION = "all"
MAX_PATCHED_FRACTION = 0.125
MAX_SMALL_PIECES = 16
_PARTITION_COLUMN = "part"


class MissingTableError(FileNotFoundError):
    """The table was never written, or its first write didn't finish."""


class Table:
    """A snapshot of the table at ``path`` when opened, plus any updates made through this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = Folder(spark, f"{path}/_commits")
        self.version = self._latest_version()
        stored_state = (
            json.loads(self._commits.read_text(_commit_file_name(self.version)))
            if self.exists
            else {}
        )
        self._state = {"parts": {}, "patches": [], "properties": {}} | stored_state

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.version > 0

    @property
    def parts(self) -> list[str]:
        """The sorted partition names. Each partition can be read and replaced independently."""
        return sorted(self._state["parts"])

    @property
    def properties(self) -> dict[str, Any]:
        """Small JSON values that are committed together with the data."""
        return dict(self._state["properties"])

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions plus all patched rows. Other partitions are pruned."""
        folders = self._folders(parts)
        if not self._state["patches"]:
            return self._open(folders)
        affected_folders = set(self._folders(self.properties.get("patched_parts")))
        base_df = self._open(folder for folder in folders if folder in affected_folders)
        unpatched_df = anti_join(
            base_df, self._open(self._state["patches"]), self.properties["patch_key"]
        )
        if unaffected_folders := [
            folder for folder in folders if folder not in affected_folders
        ]:
            unpatched_df = self._open(unaffected_folders).unionByName(unpatched_df)
        return unpatched_df.unionByName(self.patched_rows())

    def patched_rows(self) -> DataFrame:
        """Return the rows for each patched key from the latest patch that contains it."""
        patches = self._state["patches"]
        if len(patches) < 2:
            return self._open(patches)
        patch_dfs = (
            self._open([folder]).withColumn("_patch", lit(index))
            for index, folder in enumerate(patches)
        )
        is_latest = col("_patch") == F.max("_patch").over(
            Window.partitionBy(*self.properties["patch_key"])
        )
        return (
            reduce(DataFrame.union, patch_dfs)
            .withColumn("_patch", is_latest)
            .filter("_patch")
            .drop("_patch")
        )

    def patch_suffices(self, n_changes: int, parts: Iterable[str]) -> bool:
        """Check whether the changes plus existing patches stay within ``MAX_PATCHED_FRACTION`` of the rows in ``parts``."""
        folders = self._folders(parts)
        patches = self._state["patches"]
        n_patched = n_changes + (self._open(patches).count() if patches else 0)
        return (
            bool(folders)
            and n_patched <= MAX_PATCHED_FRACTION * self._open(folders).count()
        )

    def create_if_missing(self, schema: StructType | str) -> Table:
        """Create an empty table if it doesn't exist."""
        if self.exists:
            return self
        return self.commit(
            {}, StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )

    def replace(
        self, df: DataFrame, part: Column | str = DEFAULT_PARTITION, **properties: Any
    ) -> Table:
        """Overwrite the entire table with ``df``."""
        return self.commit(
            self.stage(df, part), df.schema, drop=self.parts, patches=[], **properties
        )

    def replace_parts(
        self,
        df: DataFrame,
        part: Column | str,
        drop: Iterable[str] = (),
        **properties: Any,
    ) -> Table:
        """Overwrite the partitions present in ``df``, remove those in ``drop`` and keep the rest.

        This clears all patches, so ``df`` must include the patched rows, as returned by ``read``.
        """
        return self.commit(
            self.stage(df, part), df.schema, drop=drop, patches=[], **properties
        )

    def patch(
        self,
        df: DataFrame,
        key: Sequence[str],
        parts: list[str] | None = None,
        **properties: Any,
    ) -> Table:
        """Write ``df`` as a patch that replaces rows by key. Accumulated small patches are compacted into one.

        ``parts`` lists the partitions affected by this and all earlier patches. Readers check only those for patched keys.
        """
        patches = self._state["patches"]
        if len(patches) >= MAX_SMALL_PIECES:
            patches = [
                self.stage(self.patched_rows(), DEFAULT_PARTITION)[DEFAULT_PARTITION]
            ]
        patches = [*patches, self.stage(df, DEFAULT_PARTITION)[DEFAULT_PARTITION]]
        return self.commit(
            {},
            self._schema,
            patches=patches,
            patch_key=list(key),
            patched_parts=parts,
            **properties,
        )

    def append(self, df: DataFrame, **properties: Any) -> Table:
        """Append ``df`` as a new partition unless it is empty. Accumulated appends are compacted, each only once."""
        appended_partitions = [name for name in self.parts if name.startswith("added-")]
        if len(appended_partitions) < MAX_SMALL_PIECES:
            return self.replace_parts(
                df, lit(f"added-{self.version + 1:08d}"), **properties
            )
        merged_df = self.read(appended_partitions).unionByName(df)
        return self.replace_parts(
            merged_df,
            f"merged-{self.version + 1:08d}",
            drop=appended_partitions,
            **properties,
        )

    def stage(self, df: DataFrame, part: Column | str) -> dict[str, str]:
        """Write ``df`` without committing it and return a mapping of partition names to folders.

        ``part`` is either a single partition name or a column that gives each row's partition.
        """
        folder = f"data/{uuid.uuid4().hex}"
        target = f"{self.path}/{folder}"
        if isinstance(part, str):
            df.write.parquet(target)
            return {part: folder}
        df.withColumn(_PARTITION_COLUMN, part).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(target, compression="zstd")
        return {
            unquote(subfolder.partition("=")[2]): subfolder
            for subfolder in self._subfolders(folder)
        }

    def commit(
        self,
        staged: Mapping[str, str],
        schema: StructType,
        drop: Iterable[str] = (),
        patches: list[str] | None = None,
        **properties: Any,
    ) -> Table:
        """Atomically commit staged partitions and ``properties``. Fails if another writer committed first."""
        dropped = {*drop, *staged}
        retained = {
            name: folder
            for name, folder in self._state["parts"].items()
            if name not in dropped
        }
        state = {
            "schema": schema.jsonValue(),
            "parts": {**retained, **staged},
            "patches": self._state["patches"] if patches is None else patches,
            "properties": {**self.properties, **properties},
        }
        state_json = json.dumps(state, indent=1)
        self._commits.create_text(_commit_file_name(self.version + 1), state_json)
        self.version, self._state = self.version + 1, json.loads(state_json)
        log.info(
            "%s is at version %d: %d parts written, %d kept",
            self.path,
            self.version,
            len(staged),
            len(retained),
        )
        return self

    def unused_folders(self) -> list[str]:
        """List data folders left by superseded or uncommitted writes, for a retention job to delete."""
        used = {*self._folders(None), *self._state["patches"]}
        used_parents = {folder.rpartition("/")[0] for folder in used}
        unused = []
        for data_folder in self._subfolders("data"):
            folders = (
                self._subfolders(data_folder)
                if data_folder in used_parents
                else [data_folder]
            )
            unused += [
                f"{self.path}/{folder}" for folder in folders if folder not in used
            ]
        return unused

    @property
    def _schema(self) -> StructType:
        if not self.exists:
            raise MissingTableError(f"No complete table at {self.path}")
        return StructType.fromJson(self._state["schema"])

    def _folders(self, parts: Iterable[str] | None) -> list[str]:
        folders = self._state["parts"]
        return [
            folders[name]
            for name in sorted(
                folders if parts is None else folders.keys() & set(parts)
            )
        ]

    def _open(self, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _latest_version(self) -> int:
        """Find the latest version by binary search. Versions are contiguous, so there is no need to list all commits."""

        def is_missing(version: int) -> bool:
            return not self._commits.has(_commit_file_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _subfolders(self, folder: str) -> list[str]:
        names = Folder(self.spark, f"{self.path}/{folder}").names()
        return [f"{folder}/{name}" for name in names if not name.startswith(("_", "."))]


def write_table(
    df: DataFrame, path: str, part: Column | str = DEFAULT_PARTITION, **properties: Any
) -> Table:
    """Overwrite the table at ``path`` with ``df``."""
    return Table(df.sparkSession, path).replace(df, part, **properties)


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"
