"""Ingest delivered trip files as a full load or as incremental upserts."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbtime.operators.frames import create_local_df
from curbtime.operators.ranking import latest_per_key
from curbtime.schema import TRIP_FILE_LINES, TRIPS
from curbtime.sources import deliveries, storage
from curbtime.sources.outputs import OutputFolder
from curbtime.sources.tables import read_table
from curbtime.sources.upserts import UpsertTable

log = logging.getLogger(__name__)

# The current version of a trip is the one that sorts last by these columns.
VERSION_ORDER = ("delivered_at", "file_name", "line_no")
FILES_PER_BATCH = 1000
BYTES_PER_BATCH = 256 * 2**30
_LEDGER_SCHEMA = StructType(
    [TRIP_FILE_LINES["file_name"], TRIP_FILE_LINES["delivered_at"]]
)


def _parse_and_quarantine(
    lines: DataFrame, output: OutputFolder, quarantine_table: str
) -> DataFrame:
    """Parse the lines once, quarantine rejected ones with their reason, and return the rest."""
    is_accepted = F.col("verdict") == deliveries.ACCEPTED
    rejected_text = F.when(~is_accepted, F.col("line_text"))
    parsed = storage.materialize_table(
        deliveries.parse_lines(lines).withColumn("line_text", rejected_text)
    )
    rejected = parsed.where(~is_accepted).withColumnRenamed("verdict", "reason")
    output.table(
        quarantine_table, rejected.select("file_name", "line_no", "reason", "line_text")
    )
    return parsed.where(is_accepted)


def ingest(lines: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the accepted lines to ``trips``, and the rest to ``quarantine`` and ``rejected_files``.

    Returns the persisted ``trips`` table, including each trip's source ``file_name``.
    """
    output.table("rejected_files", deliveries.rejected_files(lines))
    accepted = _parse_and_quarantine(lines, output, "quarantine")
    return output.table("trips", accepted.select("file_name", *TRIPS.names))


class CurrentTrips:
    """An incrementally loaded table holding the latest delivered version of each trip.

    The ``ledger`` is a write-ahead log of the files in each batch. An interrupted load resumes by
    finishing its pending batch, then continues with the files not yet in the ledger. A file
    redelivered with a later delivery time is loaded as a correction.
    """

    def __init__(self, folder: OutputFolder) -> None:
        self._folder = folder
        self._table = UpsertTable(
            folder.child("trips"),
            StructType([*TRIPS, *(TRIP_FILE_LINES[name] for name in VERSION_ORDER)]),
            merge=lambda versions: latest_per_key(versions, ["id"], VERSION_ORDER),
        )

    def read(self) -> DataFrame:
        """Return the current trips, each with its source ``file_name``."""
        return self._table.read().select(*TRIPS.names, "file_name")

    def load(
        self,
        source: deliveries.ArchiveSource | deliveries.LandingFolder,
        files_per_batch: int = FILES_PER_BATCH,
        bytes_per_batch: int = BYTES_PER_BATCH,
    ) -> int:
        """Load new files, oldest first, and return the number of batches loaded.

        New lines are staged in one partition per batch, so the source is listed and read only once
        regardless of the batch count. A batch ends when it reaches the file or byte limit.
        """
        spark = self._folder.spark
        first_batch = self._table.next_batch_no
        source_files = storage.checkpoint_table(source.files())
        plan = storage.checkpoint_table(
            self._plan(source_files, first_batch, files_per_batch, bytes_per_batch)
        )
        (last_batch,) = plan.agg(F.max("batch_no")).first()
        if last_batch is None:
            return 0
        staging_dir = storage.create_scratch_path(spark)
        plan.write.partitionBy("batch_no").parquet(f"{staging_dir}/files")
        source.lines_of(plan).write.partitionBy("batch_no").parquet(
            f"{staging_dir}/lines"
        )

        def read_staged(table: str, batch_no: int, schema: StructType) -> DataFrame:
            path = f"{staging_dir}/{table}/batch_no={batch_no}"
            exists = storage.exists(spark, path)
            return (
                read_table(spark, path, schema)
                if exists
                else create_local_df(spark, [], schema)
            )

        for batch_no in range(first_batch, last_batch + 1):
            self._folder.table(
                f"ledger/{batch_no}", read_staged("files", batch_no, _LEDGER_SCHEMA)
            )
            lines = read_staged("lines", batch_no, TRIP_FILE_LINES)
            accepted = _parse_and_quarantine(
                lines, self._folder, f"quarantine/{batch_no}"
            )
            self._table.upsert(accepted, batch_no)
            log.info("loaded batch %d into %s", batch_no, self._folder.root)
        return last_batch + 1 - first_batch

    def _plan(
        self, source_files: DataFrame, first_batch: int, max_files: int, max_bytes: int
    ) -> DataFrame:
        """Return the ledger rows still to be loaded, each with its assigned ``batch_no``."""
        has_pending = storage.is_write_complete(
            self._folder.spark, self._ledger_path(first_batch)
        )
        pending_files = self._ledger([first_batch] if has_pending else [])
        if missing_files := pending_files.join(
            source_files, "file_name", "left_anti"
        ).collect():
            names = ", ".join(sorted(row.file_name for row in missing_files))
            raise ValueError(f"batch {first_batch} is unfinished and needs {names}")

        # A batch has max_files slots. Each file takes at least one, and large files take several.
        slots_by_size = F.ceil(F.col("bytes") / max_bytes * max_files)
        slots = F.least(F.greatest(slots_by_size, F.lit(1)), F.lit(max_files))
        offset = F.sum(slots).over(Window.orderBy("delivered_at", "file_name")) - slots
        ledger = self._ledger(range(first_batch + has_pending))
        join_condition = [
            source_files[name].eqNullSafe(ledger[name]) for name in _LEDGER_SCHEMA.names
        ]
        new_files = source_files.join(ledger, join_condition, "left_anti").select(
            *_LEDGER_SCHEMA.names,
            (first_batch + has_pending + F.floor(offset / max_files)).alias("batch_no"),
        )
        return new_files.union(pending_files.withColumn("batch_no", F.lit(first_batch)))

    def _ledger_path(self, batch_no: int) -> str:
        return self._folder.path(f"ledger/{batch_no}")

    def _ledger(self, batches: range | list[int]) -> DataFrame:
        spark = self._folder.spark
        if not batches:
            return create_local_df(spark, [], _LEDGER_SCHEMA)
        return spark.read.schema(_LEDGER_SCHEMA).parquet(
            *map(self._ledger_path, batches)
        )
