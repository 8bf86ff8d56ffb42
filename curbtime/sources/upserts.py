"""A keyed Parquet table with exactly-once upserts of numbered batches."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from curbtime.operators.frames import create_local_df
from curbtime.sources.outputs import OutputFolder


@dataclass(frozen=True)
class _TableVersion:
    """Manifest of the base and delta folders in the table as of a committed batch."""

    batch_no: int = -1
    base: str | None = None
    base_rows: int = 0
    changes: Sequence[str] = ()
    changed_rows: int = 0


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table made up of a compacted base and subsequent delta batches.

    Keys such as trip ids are not clustered, so merging on every write would rewrite the whole
    table. Instead, deltas are merged at read time and compacted into a new base once they exceed
    ``max_pending_share`` of the base row count. The amortized cost per batch therefore scales
    with batch size rather than table size.

    Commits are atomic: a batch only writes folders that the current version does not reference,
    then overwrites the older of two version files, so a partial write leaves the table unchanged.
    Requires a single writer that numbers its batches consecutively from 0.

    ``merge`` reduces rows to one per key. It must give the same result whether rows are merged
    all at once or incrementally.
    """

    folder: OutputFolder
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    max_pending_share: float = 0.5

    @property
    def next_batch_no(self) -> int:
        """The last committed batch number plus one."""
        return self._current().batch_no + 1

    def read(self) -> DataFrame:
        """Return the current snapshot, which stays valid until the second compaction from now."""
        return self._rows(self._current())

    def upsert(self, changes: DataFrame, batch_no: int) -> None:
        """Upsert a batch into the table. Replaying a committed batch number is a no-op."""
        version = self._current()
        if batch_no <= version.batch_no:
            # A streaming query only commits its state if the replayed batch is consumed.
            changes.write.format("noop").mode("append").save()
            return
        if batch_no != version.batch_no + 1:
            raise ValueError(
                f"expected batch {version.batch_no + 1}, got batch {batch_no}"
            )

        delta_name = f"changes/{batch_no}"
        row_count = self.folder.table(
            delta_name, changes.select(*self.schema.names)
        ).count()
        version = replace(
            version, batch_no=batch_no, changed_rows=version.changed_rows + row_count
        )
        if row_count:
            version = replace(version, changes=[*version.changes, delta_name])
        if version.changed_rows > self.max_pending_share * version.base_rows:
            base = "base-b" if version.base == "base-a" else "base-a"
            version = _TableVersion(
                batch_no, base, self.folder.table(base, self._rows(version)).count()
            )
        self.folder.summary(f"version-{batch_no % 2}", asdict(version))

    def _current(self) -> _TableVersion:
        manifests = (
            self.folder.read_summary(f"version-{slot}") or {} for slot in range(2)
        )
        return max(
            (_TableVersion(**fields) for fields in manifests),
            key=lambda version: version.batch_no,
        )

    def _rows(self, version: _TableVersion) -> DataFrame:
        paths = [
            self.folder.path(name) for name in (version.base, *version.changes) if name
        ]
        if not paths:
            return create_local_df(self.folder.spark, [], self.schema)
        df = self.folder.spark.read.schema(self.schema).parquet(*paths)
        return self.merge(df) if version.changes else df
