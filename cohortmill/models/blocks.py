"""Tree aggregation of numeric rows into small summaries, such as gradients or covariance matrices.

Tasks read their rows as NumPy blocks, with NaN for null. A block's summary is a dictionary, usually with one entry
per model, whose values merge with the + operator. Only merged summaries leave the executors.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, is_dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from cohortmill.runtime import checkpoint

# The number of summaries merged at each node of the aggregation tree.
_FAN_IN = 64

Batches = Iterator[pa.RecordBatch]
BlockSummary = Callable[[np.ndarray], dict]


def _batches_to_matrices(batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        yield np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns],
            dtype=float,
        ).T


def _serialize(value: Any) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array([pickle.dumps(value)], pa.binary())], names=["packed"]
    )


def _deserialize(batches: Batches) -> Iterator[Any]:
    for batch in batches:
        yield from (pickle.loads(cell.as_buffer()) for cell in batch.column("packed"))


def _dataclasses_to_dicts(summary: dict) -> dict:
    """Convert dataclass values to dicts for serialization, because an executor may be unable to import their class."""
    return {
        key: vars(value) if is_dataclass(value) else value
        for key, value in summary.items()
    }


def _dicts_to_dataclasses(summary: dict, kind: type | None) -> dict:
    return {key: kind(**fields) for key, fields in summary.items()} if kind else summary


def _merge_summaries(summaries: Iterable[dict]) -> dict:
    merged = {}
    for summary in summaries:
        merged |= {
            key: merged[key] + value if key in merged else value
            for key, value in summary.items()
        }
    return merged


@dataclass(frozen=True)
class Blocks:
    """Numeric rows prepared for block-wise aggregation. ``tasks`` is the number of partitions, if known."""

    rows: DataFrame
    read: Callable[[Batches], Iterator[np.ndarray]] = _batches_to_matrices
    tasks: int = _FAN_IN**2

    def summarise(
        self, summarise_block: BlockSummary, kind: type | None = None
    ) -> dict:
        """Summarise every block and tree-aggregate the results. ``kind`` is the values' dataclass, if any."""
        partials = self._merged(summarise_block, kind, _FAN_IN).collect()
        return _merge_summaries(
            _dicts_to_dataclasses(pickle.loads(row.packed), kind) for row in partials
        )

    def conclude(
        self,
        summarise_block: BlockSummary,
        kind: type,
        finalise: Callable,
        result_type: type,
    ) -> dict:
        """Aggregate fully on the executors and collect only ``finalise(key, value)``, a ``result_type`` instance."""
        results = self._merged(summarise_block, kind, 1, finalise).collect()
        return _merge_summaries(
            _dicts_to_dataclasses(pickle.loads(row.packed), result_type)
            for row in results
        )

    def tabulate(
        self, summarise_block: BlockSummary, kind: type, columns: Callable, schema: str
    ) -> DataFrame:
        """Aggregate fully on the executors and build a DataFrame from the arrays in ``columns(key, value)``."""

        def to_rows(batches: Batches) -> Batches:
            for tables in _deserialize(batches):
                yield from map(pa.record_batch, tables.values())

        return self._merged(summarise_block, kind, 1, columns).mapInArrow(
            to_rows, schema
        )

    def _merged(
        self,
        summarise_block: BlockSummary,
        kind: type | None,
        max_partials: int,
        finalise: Callable | None = None,
    ) -> DataFrame:
        def add_merge_stage(
            rows: DataFrame,
            get_summaries: Callable[[Batches], Iterable[dict]],
            is_last: bool,
        ) -> DataFrame:
            def merge_partition(batches: Batches) -> Batches:
                with np.errstate(all="ignore"):
                    merged = _merge_summaries(get_summaries(batches))
                    if is_last and finalise:
                        merged = {
                            key: finalise(key, value) for key, value in merged.items()
                        }
                yield _serialize(_dataclasses_to_dicts(merged))

            return rows.mapInArrow(merge_partition, "packed binary")

        def read_partials(batches: Batches) -> Iterator[dict]:
            return (
                _dicts_to_dataclasses(summary, kind)
                for summary in _deserialize(batches)
            )

        read, n_tasks = self.read, self.tasks
        merged = add_merge_stage(
            self.rows,
            lambda batches: map(summarise_block, read(batches)),
            n_tasks <= max_partials,
        )
        while n_tasks > max_partials:
            n_tasks = math.ceil(n_tasks / _FAN_IN)
            repartitioned = merged.withColumn(
                "branch", spark_partition_id() % n_tasks
            ).repartition("branch")
            merged = add_merge_stage(
                repartitioned, read_partials, n_tasks <= max_partials
            )
        return merged


@contextmanager
def cached_blocks(rows: DataFrame) -> Iterator[Blocks]:
    """Yield reusable blocks: serialized once, checkpointed to survive executor loss, and cached until exit."""
    serialized = checkpoint(
        rows.mapInArrow(
            lambda batches: map(_serialize, _batches_to_matrices(batches)),
            "packed binary",
        )
    )
    n_partitions = serialized.rdd.getNumPartitions()
    try:
        yield Blocks(serialized.persist(), _deserialize, n_partitions)
    finally:
        serialized.unpersist()
