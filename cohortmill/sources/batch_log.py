"""An append-only table of numbered batches, whose write cost scales with batch size rather than table size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortmill.sources import filesystem

_MIN_PARTS_TO_COMPACT = 6

# The inclusive range of batch IDs stored in a part.
Part = tuple[int, int]


@dataclass(frozen=True)
class BatchLog:
    """A single-writer log of Parquet parts, sorted by key so that key filters benefit from data skipping.

    A part is committed by creating an empty marker file, so appends are atomic and idempotent. Adjacent parts of
    similar size are merged with ``compact``, which keeps the part count logarithmic. Parts replaced by compaction are
    no longer read, but are not deleted.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: Sequence[str]
    compact: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Read all committed batches, some of which may have been compacted."""
        return self._read(self._parts())

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch, unless the same or a higher batch ID has already been committed."""
        parts = self._parts()
        if parts and batch_id <= parts[-1][1]:
            return
        candidate_parts = [self._write((batch_id, batch_id), df)]
        while parts and self._size(parts[-1]) <= 2 * sum(
            map(self._size, candidate_parts)
        ):
            candidate_parts.append(parts.pop())
        first_id, last_id = candidate_parts[0]
        if len(candidate_parts) >= _MIN_PARTS_TO_COMPACT:
            compacted_df = self.compact(self._read(candidate_parts)).repartitionByRange(
                *self.key
            )
            first_id, last_id = self._write(
                (candidate_parts[-1][0], batch_id), compacted_df
            )
        filesystem.create_marker(
            self.spark, f"{self.folder}/added/{last_id:010d}-{first_id:010d}"
        )

    def _parts(self) -> list[Part]:
        parts: list[Part] = []
        for marker in filesystem.list_folder(self.spark, f"{self.folder}/added"):
            last_id, first_id = map(int, marker.split("-"))
            parts = [
                *(part for part in parts if part[1] < first_id),
                (first_id, last_id),
            ]
        return parts

    def _read(self, parts: Sequence[Part]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*map(self._path, parts))

    def _write(self, part: Part, df: DataFrame) -> Part:
        filesystem.publish(
            self.spark,
            self._path(part),
            df.sortWithinPartitions(*self.key).write.parquet,
        )
        return part

    def _size(self, part: Part) -> int:
        return filesystem.size(self.spark, self._path(part))

    def _path(self, part: Part) -> str:
        return f"{self.folder}/batches-{part[0]}-{part[1]}"
