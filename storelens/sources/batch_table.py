"""A keyed table updated in numbered batches, safe to replay and resume.

Each attempt to write a batch has a folder of its own. A batch counts once its entry in the
table's log, written last, names that folder; a half-written attempt is never read, and a
replay takes the place of the earlier one. Reading returns, per key, the row of the highest
batch that holds the key.

Now and then the current rows are written anew as a snapshot. Batches after it log to a folder
named for it, so reading takes the last snapshot and the few batches since, however many there
were before. Snapshots become rarer as they become more.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH_COL = "batch_id"
SNAPSHOT_AFTER = 20  # batches, at least, between two snapshots


class BatchTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], snapshot_after: int = SNAPSHOT_AFTER):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.snapshot_after = snapshot_after

    def _entries(self, log: str) -> dict[int, str]:
        """Folder of each batch that a log holds."""
        try:
            rows = self.spark.read.parquet(f"{self.path}/{log}/*").collect()  # one row per batch
        except AnalysisException:  # nothing logged yet
            return {}
        return {r[BATCH_COL]: r["folder"] for r in rows}

    def _snapshot(self, before_batch: int | None = None) -> tuple[int, str | None]:
        """The last snapshot of batches below ``before_batch``: the first batch after it, and its folder."""
        found = {b: f for b, f in self._entries("snapshots").items() if before_batch is None or b <= before_batch}
        return max(found.items()) if found else (0, None)

    def merged_batches(self) -> set[int]:
        """Ids of the batches already written, empty ones included."""
        return set(self._entries("log/*"))

    def has_batch(self, batch_id: int) -> bool:
        """Whether a batch was written to the end."""
        return batch_id in self._entries(f"log/{self._snapshot(batch_id)[0]}")

    def _log_folder(self, log: str, batch_id: int, folder: str) -> None:
        entry = self.spark.range(1).select(F.lit(int(batch_id)).cast("long").alias(BATCH_COL), F.lit(folder).alias("folder"))
        entry.write.mode("overwrite").parquet(f"{self.path}/{log}/{int(batch_id)}")

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write the new rows of batch ``batch_id``, replacing an earlier attempt.

        Batches come in ascending order; only those since the last snapshot can be replayed.
        """
        snapshots = self._entries("snapshots")
        start = max(snapshots, default=0)
        if batch_id < start:
            raise ValueError(f"Batch {batch_id} is part of a snapshot already.")
        earlier = [b for b in self._entries(f"log/{start}") if b < batch_id]
        if len(earlier) >= max(self.snapshot_after, len(snapshots)):
            start = batch_id
            folder = f"rows/before-{int(batch_id)}-{uuid.uuid4().hex}"
            self._read_rows(batch_id).write.parquet(f"{self.path}/{folder}")
            self._log_folder("snapshots", batch_id, folder)
        folder = f"rows/{int(batch_id)}-{uuid.uuid4().hex}"
        rows.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long")).write.parquet(f"{self.path}/{folder}")
        self._log_folder(f"log/{start}", batch_id, folder)

    def _read_rows(self, before_batch: int | None = None) -> DataFrame | None:
        """Latest row per key with the batch it came from."""
        start, snapshot = self._snapshot(before_batch)
        folders = [folder for batch, folder in self._entries(f"log/{start}").items()
                   if before_batch is None or batch < before_batch]
        folders += [snapshot] if snapshot else []
        if not folders:
            return None
        rows = self.spark.read.parquet(*[f"{self.path}/{folder}" for folder in folders])
        values = [c for c in rows.columns if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def read(self, before_batch: int | None = None) -> DataFrame | None:
        """Latest row per key, optionally only from batches below ``before_batch``."""
        rows = self._read_rows(before_batch)
        return None if rows is None else rows.drop(BATCH_COL)

    def add_batch(self, counts: DataFrame, batch_id: int) -> None:
        """Add a batch's counts to those of the same keys before it; every other column is a count.

        As the sums build on earlier batches alone, a replayed batch gives the same result.
        """
        before = self.read(before_batch=batch_id)
        if before is not None:
            names = [c for c in counts.columns if c not in self.keys]
            counts = counts.join(before.select(*self.keys, *[F.col(c).alias(f"_{c}") for c in names]), self.keys, "left").select(
                *self.keys, *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in names])
        self.write_batch(counts, batch_id)
