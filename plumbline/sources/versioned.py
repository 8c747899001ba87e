"""Versioned Parquet tables with atomic appends and upserts on any Hadoop file system."""

import json
import uuid
from collections.abc import Callable, Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.sources.folders import (
    list_dir,
    exists,
    get_dir_size,
    read_text_file,
    write_text_atomic,
)

MAX_UNMERGED_CHANGES = 16
# An older part is included in a compaction only if it is at most this multiple of the newer parts' total size.
COMPACTION_RATIO = 2

# A part is a directory of Parquet files within one partition: (path relative to the table root, size in bytes).
Part = tuple[str, int]


class VersionedTable:
    """A table stored as immutable parts, with one manifest per version. Supports a single writer at a time.

    A version is committed once its manifest exists, so a failed write leaves the previous version readable.
    Reads union the parts and apply ``merge`` to get one row per key (merge-on-read). Without ``merge``, the table
    is append-only.

    The cost of a commit is proportional to the rows it contains. When a partition has too many parts, the newest are
    compacted into one. A large older part is rewritten only once the changes reach half its size.

    ``changes_along`` optionally names a low-cardinality, non-null key column, such as a date, where each commit
    affects only some values. ``partition_by`` optionally maps it to an integer partition value, such as the year.
    Only the affected partitions and, through predicate pushdown, the affected values then go through ``merge`` and
    its shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        changes_along: str | None = None,
        partition_by: Callable[[str], Column] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.merge = merge
        self.changes_along = changes_along
        self.partition_by = partition_by
        self._versions = []

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order.

        The directory listing is cached; later calls only check for subsequent versions.
        """
        if not self._versions:
            file_names = list_dir(self.spark, f"{self.folder}/_manifests")
            self._versions = [
                int(name.removesuffix(".json"))
                for name in file_names
                if name.endswith(".json")
            ]
        while self._versions and exists(
            self.spark, self._manifest_path(self._versions[-1] + 1)
        ):
            self._versions.append(self._versions[-1] + 1)
        return list(self._versions)

    def next_version(self) -> int:
        """Return the next version number, or 0 for a new table."""
        return max(self.versions(), default=-1) + 1

    def commit(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Append or upsert rows, which must be unique per key. No-op if the version already exists."""
        self._write(changes_df, version, "change")

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, version, "whole")

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        manifest = self._manifest(version)
        partitions = manifest["live"].values()
        unmerged_partitions = [parts for parts in partitions if len(parts) > 1]
        if not (self.merge and unmerged_partitions):
            return self._scan(manifest, chain(*partitions))
        compacted_df = self._scan(
            manifest, (parts[0] for parts in partitions if len(parts) == 1)
        )
        base_df = self._scan(manifest, (parts[0] for parts in unmerged_partitions))
        changes_df = self._scan(
            manifest, chain(*(parts[1:] for parts in unmerged_partitions))
        )
        is_affected = self._touched_by(changes_df)
        merged_df = self.merge(base_df.filter(is_affected).union(changes_df))
        return compacted_df.union(base_df.filter(~is_affected)).unionByName(merged_df)

    def read_touched(self, version: int) -> DataFrame:
        """Read the previous version's rows that this version's commit may have affected, without merging them."""
        previous_manifest = self._manifest(version - 1)
        parts = chain(
            *(
                previous_manifest["live"].get(partition, [])
                for partition in self._manifest(version)["added"]
            )
        )
        return self._scan(previous_manifest, parts).filter(
            self._touched_by(self.read_change(version))
        )

    def read_change(self, version: int) -> DataFrame:
        """Read only the rows committed in ``version``."""
        manifest = self._manifest(version)
        return self._scan(manifest, manifest["added"].values())

    def superseded(self) -> list[str]:
        """List the directories that only older versions need. Deleting them is left to the retention policy."""
        manifests = [self._manifest(version) for version in self.versions()]
        all_paths = {
            path
            for manifest in manifests
            for path, _ in chain(manifest["added"].values(), *manifest["live"].values())
        }
        live_paths = {
            path
            for latest in manifests[-1:]
            for path, _ in chain(*latest["live"].values())
        }
        return [f"{self.folder}/{path}" for path in sorted(all_paths - live_paths)]

    def _touched_by(self, changes_df: DataFrame) -> Column:
        if not self.changes_along:
            return F.lit(True)
        values = changes_df.select(self.changes_along).distinct().collect()
        return F.col(self.changes_along).isin([value for (value,) in values])

    def _write(self, rows: DataFrame, version: int | None, kind: str) -> None:
        committed_versions = self.versions()
        version = self.next_version() if version is None else version
        if version in committed_versions:
            return
        added_parts = self._write_parts(rows, version)
        live_parts = (
            self._manifest(committed_versions[-1])["live"]
            if committed_versions and kind == "change"
            else {}
        )
        for partition, part in added_parts.items():
            live_parts.setdefault(partition, []).append(part)
        manifest = {
            "schema": rows.schema.jsonValue(),
            "added": added_parts,
            "live": live_parts,
        }
        if self.merge:
            self._compact(manifest, version)
        write_text_atomic(
            self.spark, self._manifest_path(version), json.dumps(manifest)
        )
        self._versions.append(version)

    def _compact(self, manifest: dict, version: int) -> None:
        """Compact the newest parts of each partition that has too many, updating the manifest in place."""
        parts_to_compact = []
        for parts in manifest["live"].values():
            if len(parts) > MAX_UNMERGED_CHANGES:
                newest_parts = [parts.pop(), parts.pop()]
                while parts and parts[-1][1] <= COMPACTION_RATIO * sum(
                    size for _, size in newest_parts
                ):
                    newest_parts.append(parts.pop())
                parts_to_compact += newest_parts
        if parts_to_compact:
            for partition, part in self._write_parts(
                self.merge(self._scan(manifest, parts_to_compact)), version
            ).items():
                manifest["live"][partition].append(part)

    def _write_parts(self, rows: DataFrame, version: int) -> dict[str, Part]:
        """Write the rows to a new directory and return the new parts, keyed by partition."""
        dir_name = f"{version:010d}-{uuid.uuid4().hex[:8]}"
        if self.partition_by:
            partitioned_df = rows.withColumn(
                "partition", self.partition_by(self.changes_along)
            )
            sorted_df = partitioned_df.sortWithinPartitions(
                "partition", self.changes_along
            )
            sorted_df.write.parquet(
                f"{self.folder}/{dir_name}", partitionBy="partition"
            )
            entries = list_dir(self.spark, f"{self.folder}/{dir_name}")
            paths = {
                entry: f"{dir_name}/{entry}"
                for entry in entries
                if entry.startswith("partition=")
            }
        else:
            rows.write.parquet(f"{self.folder}/{dir_name}")
            paths = {"all": dir_name}
        return {
            key: (path, get_dir_size(self.spark, f"{self.folder}/{path}"))
            for key, path in paths.items()
        }

    def _scan(self, manifest: dict, parts: Iterable[Part]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        paths = [f"{self.folder}/{path}" for path, _ in parts]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _manifest(self, version: int | None) -> dict:
        candidate_versions = [
            v for v in self.versions() if version is None or v <= version
        ]
        if not candidate_versions:
            raise FileNotFoundError(f"Nothing has been committed to {self.folder}")
        return json.loads(
            read_text_file(self.spark, self._manifest_path(candidate_versions[-1]))
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/_manifests/{version:010d}.json"
