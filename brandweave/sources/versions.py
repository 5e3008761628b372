"""State stored as versioned Parquet folders, so that a failed write never affects readers.

A version is committed only once it is marked finished, and committed versions are never modified or deleted. Each
table supports a single writer at a time.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from brandweave.schemas import LONG
from brandweave.sources.files import (
    read_completion_metadata,
    list_folder,
    mark_finished,
    create_empty_df,
)
from brandweave.sources.keyed import (
    BUCKET,
    SMALL_ROW_GROUP_OPTIONS,
    bucket_and_sort,
    look_up,
)

COMPACT_EVERY = 16


@dataclass(frozen=True)
class VersionedTable:
    """A table that stores each version as a full snapshot."""

    spark: SparkSession
    folder: str
    schema: StructType
    options: Mapping[str, str] = field(default_factory=dict)

    def path(self, version: int) -> str:
        return f"{self.folder}/v{version:08d}"

    def facts(self, version: int) -> dict[str, Any] | None:
        """Return the commit metadata of `version`, or `None` if it is not committed."""
        return read_completion_metadata(self.spark, self.path(version))

    def has(self, version: int) -> bool:
        return self.facts(version) is not None

    def latest(self) -> int | None:
        """Return the latest committed version, or `None` if there is none."""
        versions = (
            int(name[1:])
            for name in list_folder(self.spark, self.folder)
            if re.fullmatch(r"v\d+", name)
        )
        return next(filter(self.has, sorted(versions, reverse=True)), None)

    def next_version(self) -> int:
        latest = self.latest()
        return 0 if latest is None else latest + 1

    def commit(self, version: int, rows: DataFrame, **metadata: Any) -> None:
        """Commit `rows` as `version`, overwriting any partial output from a failed attempt."""
        if self.has(version):
            raise FileExistsError(f"{self.path(version)} is already finished")
        rows.select(*self.schema.names).write.mode("overwrite").options(
            **self.options
        ).parquet(self.path(version))
        mark_finished(self.spark, self.path(version), **metadata)

    def read(self, *versions: int) -> DataFrame:
        """Read the union of the given versions."""
        if not versions:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self.path, versions))

    def current(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if nothing is committed."""
        latest = self.latest()
        return self.read() if latest is None else self.read(latest)


class IncrementalTable:
    """A table that stores each version as a delta, so that write cost scales with the size of the changes.

    `fold` reduces deltas to current rows, and must give the same result whether or not part of its input is already
    reduced. Its input has an extra `version` column. Compaction is tiered: every `COMPACT_EVERY` versions are also
    stored compacted, as is every group of that many compactions, and so on. Reads therefore scan few folders, and
    write amplification stays low. With a `key`, rows can be looked up without a full scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        key: Sequence[str] = (),
    ):
        extra_columns, options = (
            (["version", BUCKET], SMALL_ROW_GROUP_OPTIONS) if key else (["version"], {})
        )
        storage_schema = StructType(
            [*schema.fields, *(StructField(name, LONG) for name in extra_columns)]
        )
        self.changes = VersionedTable(
            spark, f"{folder}/changes", storage_schema, options
        )
        self._compacted = VersionedTable(
            spark, f"{folder}/compacted", storage_schema, options
        )
        self._columns, self._key = schema.names, key
        self._fold = fold or (lambda rows: rows)

    def append(self, version: int, rows: DataFrame, **metadata: Any) -> None:
        """Commit the delta for `version`. Versions must be appended in ascending order."""
        self.changes.commit(version, self._stamped(rows, version), **metadata)
        span = 1
        while version and version % (span * COMPACT_EVERY) == 0:
            span *= COMPACT_EVERY
        if span > 1:
            deltas, first_version = self._back_to(version - span + 1, version)
            self._compacted.commit(
                version, self._stamped(self._fold(deltas), version), first=first_version
            )

    def read(
        self, version: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of `version` (default: latest). With `keys`, read and reduce only the matching rows."""
        rows, _ = self._back_to(
            0, self.changes.next_version() - 1 if version is None else version
        )
        return self._fold(rows if keys is None else look_up(rows, keys)).select(
            *self._columns
        )

    def _stamped(self, rows: DataFrame, version: int) -> DataFrame:
        versioned_rows = rows.select(
            *self._columns, lit(version).cast(LONG).alias("version")
        )
        return (
            bucket_and_sort(versioned_rows, self._key) if self._key else versioned_rows
        )

    def _back_to(self, first: int, version: int) -> tuple[DataFrame, int]:
        """Return the deltas from `first` or earlier to `version`, using the fewest folders, and their start version."""
        delta_versions, compacted_versions = [], []
        while version >= first:
            if (
                version % COMPACT_EVERY == 0
                and (metadata := self._compacted.facts(version)) is not None
            ):
                compacted_versions.append(version)
                version = metadata.get("first", 0)
            elif self.changes.has(version):
                delta_versions.append(version)
            version -= 1
        rows = self.changes.read(*delta_versions)
        return (
            rows.unionByName(self._compacted.read(*compacted_versions))
            if compacted_versions
            else rows
        ), version + 1
