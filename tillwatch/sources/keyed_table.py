"""A Parquet table with one row per key and idempotent upserts."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.operators.frames import aggregate, union_by_name
from tillwatch.sources.files import Journal, create_empty_df

MAX_PENDING_CHANGES = 12


class KeyedTable:
    """A merge-on-read table whose revisions are snapshots (``full``) or per-upsert deltas (``changes``).

    Upsert cost scales with the number of changed rows. Reads merge the deltas into the latest snapshot, and after
    MAX_PENDING_CHANGES deltas they are compacted into a new one. A revision is committed once it is in the journal.

    Writes are identified by ``load_id``. Repeating a load is a no-op, so replays are safe.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self._writes = Journal(spark, f"{folder}/writes")

    def has_load(self, load_id: str | None) -> bool:
        """Return whether the given load has been committed."""
        return bool(load_id and self._writes.get(load_id))

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or its state before the given load."""
        commit = self._writes.get(before) if before else None
        return self._overlay(
            self._layers(commit["before"] if commit else self._current_revisions())
        )

    def upsert(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Insert or replace rows by key. The input must have at most one row per key."""
        revisions = self._current_revisions()
        if len(revisions) > MAX_PENDING_CHANGES:
            self._publish(
                self._overlay([*self._layers(revisions), rows]),
                load_id,
                revisions,
                kept=[],
            )
        else:
            self._publish(rows, load_id, revisions, kept=revisions)

    def replace(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Overwrite the table with the given rows."""
        self._publish(rows, load_id, self._current_revisions(), kept=[])

    def _publish(
        self, rows: DataFrame, load_id: str | None, before: list[str], kept: list[str]
    ) -> None:
        if not self.has_load(load_id):
            revision = f"{len(self._writes) + 1:010d}-{'changes' if kept else 'full'}-{uuid.uuid4().hex}"
            rows.write.parquet(f"{self.folder}/{revision}")
            self._writes.append({"before": before, "after": [*kept, revision]}, load_id)

    def _current_revisions(self) -> list[str]:
        return (self._writes.last() or {}).get("after", [])

    def _layers(self, revisions: list[str]) -> list[DataFrame]:
        return [
            self.spark.read.schema(self.schema).parquet(f"{self.folder}/{name}")
            for name in revisions
        ]

    def _overlay(self, layers: list[DataFrame]) -> DataFrame:
        if len(layers) < 2:
            return layers[0] if layers else create_empty_df(self.spark, self.schema)
        columns = layers[0].columns
        combined_df = union_by_name(
            layer.withColumn("_layer", lit(index)) for index, layer in enumerate(layers)
        )
        latest_df = aggregate(
            combined_df,
            self.keys,
            f"max_by(struct({', '.join(columns)}), _layer) AS _row",
        )
        return latest_df.select("_row.*")
