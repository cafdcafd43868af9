"""Predictive mean matching: impute each recipient with the value of one of the donors with the nearest predictions.

Donors are sorted within each pool by prediction and then by value, and those with equal predictions form a *level*.
Each recipient first samples one of its k nearest neighbours. All donors at that neighbour's distance are tied, so the
final donor is then sampled uniformly from all of them, even if there are more than k.

Pools are range-partitioned into *buckets* (the ``stretch`` column) of roughly equal size, splitting large levels if
necessary. Each task matches the recipients of one bucket and needs only the boundary levels of the other buckets.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, xxhash64
from pyspark.sql.types import StructType

from cohortmill.operators.joins import dimension_join
from cohortmill.operators.reshape import union_all
from cohortmill.runtime import materialize, create_small_dataframe

_ROWS_PER_STRETCH = 200_000
_SAMPLES_PER_BUCKET = 32
_BATCHES_PER_CHUNK = 10

# A level's donors have ranks from ``first`` (inclusive) to ``end`` (exclusive).
_LEVEL_DTYPE = np.dtype([("prediction", float), ("first", np.int64), ("end", np.int64)])
_LEVELS_SCHEMA = "array<struct<prediction double, first long, end long>>"
_CHUNKS_SCHEMA = "stretch int, pool long, predictions array<double>, values array<double>, counts array<long>"
_PACKED_SCHEMA = f"stretch int, pool long, levels {_LEVELS_SCHEMA}, edges {_LEVELS_SCHEMA}, values array<double>, ends array<long>"


def match_donors(donors: DataFrame, recipients: DataFrame, k: int) -> DataFrame:
    """Return each recipient's ``row`` with the ``value`` of a donor sampled from the ``k`` nearest in its pool.

    Both inputs need an integer ``pool``, a ``prediction`` and a random long ``lot``. Each donor row represents ``count``
    donors with the same ``value``, and every pool needs at least one. Ties are broken at random. The result does not
    depend on how the inputs are partitioned.
    """
    partitioner = _Cuts.of(union_all([donors, recipients]))
    packed = materialize(
        partitioner.grouped(partitioner.deal(donors)).applyInArrow(
            lambda chunks: _pack_donors(chunks, k), _PACKED_SCHEMA
        )
    )
    donor_index = _Outline.of(packed)
    schema = StructType.fromDDL("stretch int, rank long, value double, lot long").add(
        recipients.schema["row"]
    )
    recipient_groups = partitioner.grouped(
        partitioner.locate(recipients).withColumn("ticket", xxhash64("lot"))
    )
    sampled = recipient_groups.cogroup(partitioner.grouped(packed)).applyInArrow(
        lambda a, b: donor_index.draw(a, b, k), schema
    )
    sampled = materialize(sampled)
    is_cross_bucket = col("stretch").isNotNull()
    matched = sampled.filter(~is_cross_bucket).select("row", "value")
    pending = sampled.filter(is_cross_bucket)
    pending_counts = dict(pending.groupBy("stretch").count().collect())
    return (
        matched.unionByName(_fetch_cross_bucket_values(pending, packed, pending_counts))
        if pending_counts
        else matched
    )


@dataclass(frozen=True)
class _Cuts:
    """Range partitioner with sorted bucket boundaries. These are sampled, which affects load balancing but not results."""

    pools: np.ndarray
    places: np.ndarray
    stretches: int

    @classmethod
    def of(cls, df: DataFrame) -> "_Cuts":
        """Compute boundaries that balance the combined number of donor and recipient rows per bucket."""
        keys = df.select("pool", "prediction", coalesce("value", lit(-math.inf)))
        sample = keys.sample(
            fraction=min(_SAMPLES_PER_BUCKET / _ROWS_PER_STRETCH, 1.0), seed=0
        ).toArrow()
        pool, prediction, value = (column.to_numpy() for column in sample.columns)
        splits = np.lexsort((value, prediction, pool))[
            _SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET
        ]
        return cls(
            pool[splits],
            _places(prediction[splits], value[splits]),
            len(splits) + max(len(set(pool)), 1),
        )

    def locate(self, recipients: DataFrame) -> DataFrame:
        """Add each recipient's bucket ID as the ``stretch`` column."""

        @arrow_udf("int")
        def assign_bucket(
            pool: pa.Array, prediction: pa.Array, lot: pa.Array
        ) -> pa.Array:
            low, high = (
                _places(prediction.to_numpy(), value) for value in (-math.inf, math.inf)
            )
            return pa.array(self._find(pool.to_numpy(), low, high, lot.to_numpy()))

        return recipients.withColumn(
            "stretch", assign_bucket("pool", "prediction", "lot")
        )

    def deal(self, donors: DataFrame) -> DataFrame:
        """Group donors into array chunks per bucket, which are much cheaper to shuffle and sort than individual rows."""

        def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            while buffered := list(islice(batches, _BATCHES_PER_CHUNK)):
                pool, lot, prediction, value, count = (
                    column.to_numpy()
                    for column in pa.Table.from_batches(buffered).columns
                )
                sort_keys = _places(prediction, value)
                bucket_ids = self._find(pool, sort_keys, sort_keys, lot)
                order = bucket_ids.argsort()
                last_idx = _run_end_indices(bucket_ids[order])
                arrays = {
                    "predictions": prediction[order],
                    "values": value[order],
                    "counts": count[order],
                }
                lists = {
                    name: pa.ListArray.from_arrays(np.append(0, last_idx + 1), array)
                    for name, array in arrays.items()
                }
                yield pa.record_batch(
                    {
                        "stretch": bucket_ids[order[last_idx]],
                        "pool": pool[order[last_idx]],
                        **lists,
                    }
                )

        typed_donors = donors.selectExpr(
            "bigint(pool)",
            "lot",
            "double(prediction)",
            "double(value)",
            "bigint(count)",
        )
        return typed_donors.mapInArrow(build_chunks, _CHUNKS_SCHEMA)

    def grouped(self, df: DataFrame) -> GroupedData:
        """Group rows by bucket, using enough partitions that most buckets get their own."""
        return df.repartition(2 * self.stretches, "stretch").groupBy("stretch")

    def _find(
        self, pool: np.ndarray, low: np.ndarray, high: np.ndarray, lot: np.ndarray
    ) -> np.ndarray:
        """Map each row's key range to a bucket, salting by ``lot`` if it spans several (e.g. in a large level)."""
        bucket_ids = np.empty(len(pool), np.int32)
        for pool_id in np.unique(pool):
            row_idx = np.flatnonzero(pool == pool_id)
            boundaries = self.places[self.pools == pool_id]
            first = boundaries.searchsorted(low[row_idx], "left")
            last = boundaries.searchsorted(high[row_idx], "right")
            # Offset by the pool ID so that pools never share a bucket.
            bucket_ids[row_idx] = (
                pool_id
                + self.pools.searchsorted(pool_id)
                + first
                + lot[row_idx] % (last - first + 1)
            )
        return bucket_ids


@dataclass(frozen=True)
class _Outline:
    """Per-pool index of the buckets that contain donors, with their starting ranks and boundary levels."""

    stretches: Mapping[int, np.ndarray]
    starts: Mapping[int, np.ndarray]
    edges: Mapping[int, np.ndarray]

    @classmethod
    def of(cls, packed: DataFrame) -> "_Outline":
        """Collect each bucket's boundary levels and convert their ranks from bucket-local to pool-wide."""
        buckets = defaultdict(list)
        starts = defaultdict(list)
        edges = defaultdict(list)
        offsets = Counter()
        for bucket, pool, levels in sorted(
            packed.select("stretch", "pool", "edges").collect()
        ):
            buckets[pool].append(bucket)
            starts[pool].append(offsets[pool])
            edges[pool].append(_levels(*map(np.array, zip(*levels)), offsets[pool]))
            offsets[pool] += levels[-1].end
        return cls(
            *(
                {pool: np.hstack(parts) for pool, parts in by_pool.items()}
                for by_pool in (buckets, starts, edges)
            )
        )

    def draw(self, recipients: pa.Table, packed: pa.Table, k: int) -> pa.Table:
        """Sample a donor per recipient in one bucket. Return its ``value`` if local, else its ``stretch`` and ``rank``."""
        if not len(recipients):
            return pa.table({})
        pool = recipients["pool"][0].as_py()
        current_bucket = recipients["stretch"][0].as_py()
        buckets = self.stretches[pool]
        starts = self.starts[pool]
        partial_levels = [self.edges[pool]]
        if len(packed):
            fields = (
                field.to_numpy() for field in packed["levels"][0].values.flatten()
            )
            partial_levels.append(
                _levels(*fields, starts[buckets.searchsorted(current_bucket)])
            )
        levels = _merge_partial_levels(np.hstack(partial_levels))
        ranks = np.hstack(
            [_sample_donor_ranks(levels, batch, k) for batch in recipients.to_batches()]
        )
        bucket_idx = starts.searchsorted(ranks, "right") - 1
        ranks, is_local, values = (
            ranks - starts[bucket_idx],
            buckets[bucket_idx] == current_bucket,
            np.zeros(len(ranks)),
        )
        if is_local.any():
            values[is_local] = _values_at_ranks(packed, ranks[is_local])
        return pa.table(
            {
                "stretch": pa.array(buckets[bucket_idx], pa.int32(), mask=is_local),
                "rank": pa.array(ranks, mask=is_local),
                "value": pa.array(values, mask=~is_local),
                "lot": pa.array(recipients["lot"].to_numpy(), mask=is_local),
                "row": recipients["row"],
            }
        )


def _places(prediction: np.ndarray, value: np.ndarray | float) -> np.ndarray:
    """Encode (prediction, value) sort keys as complex numbers, which NumPy orders by real and then imaginary part."""
    sort_keys = prediction.astype(complex)
    sort_keys.imag = value
    return sort_keys


def _run_end_indices(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(sorted_values[1:] != sorted_values[:-1], True))


def _pack_donors(chunks: pa.Table, k: int) -> pa.Table:
    """Pack one bucket's donors into a single row of levels, boundary levels, values and cumulative counts."""
    prediction, value, count = (
        pc.list_flatten(lists).to_numpy() for lists in chunks.columns[2:]
    )
    sort_keys = _places(prediction, value)
    order = sort_keys.argsort()
    distinct_idx = _run_end_indices(sort_keys[order])
    sort_keys = sort_keys[order[distinct_idx]]
    ends = count[order].cumsum()[distinct_idx]
    last_idx = _run_end_indices(sort_keys.real)
    levels = pa.StructArray.from_arrays(
        [sort_keys.real[last_idx], np.append(0, ends[last_idx[:-1]]), ends[last_idx]],
        _LEVEL_DTYPE.names,
    )
    # Keep k + 1 levels per side: the outermost may continue into the adjacent bucket, whose recipients need k more.
    is_edge = np.arange(len(last_idx)) <= k
    arrays = {
        "levels": levels,
        "edges": levels.filter(is_edge | is_edge[::-1]),
        "values": sort_keys.imag,
        "ends": ends,
    }
    lists = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    return pa.table(
        {"stretch": chunks["stretch"][:1], "pool": chunks["pool"][:1], **lists}
    )


def _levels(
    prediction: np.ndarray, first: np.ndarray, end: np.ndarray, start: int = 0
) -> np.ndarray:
    return np.rec.fromarrays(
        [prediction, start + first, start + end], dtype=_LEVEL_DTYPE
    )


def _merge_partial_levels(parts: np.ndarray) -> np.ndarray:
    """Merge partial, possibly duplicated levels into one level per prediction, sorted by rank."""
    parts = parts[parts["first"].argsort()]
    last_idx = _run_end_indices(parts["prediction"])
    return _levels(
        parts["prediction"][last_idx],
        parts["first"][np.append(0, last_idx[:-1] + 1)],
        parts["end"][last_idx],
    )


def _sample_donor_ranks(
    levels: np.ndarray, recipients: pa.RecordBatch, k: int
) -> np.ndarray:
    """Sample a pool-wide donor rank for each recipient. ``lot`` selects the neighbour and ``ticket`` breaks ties."""
    prediction, lot, tiebreaker = (
        recipients[name].to_numpy()[:, None] for name in ("prediction", "lot", "ticket")
    )
    candidate_idx = levels["prediction"].searchsorted(prediction, "right") + np.arange(
        -k, k
    )
    candidates = levels.take(candidate_idx, mode="clip")
    row_idx = np.arange(len(recipients))[:, None]
    sizes = (candidates["end"] - candidates["first"]) * (
        (candidate_idx >= 0) & (candidate_idx < len(levels))
    )
    distances = np.abs(candidates["prediction"] - prediction)
    order = distances.argsort(axis=1)
    cumulative_sizes = sizes[row_idx, order].cumsum(axis=1)
    neighbour_idx = lot % np.minimum(cumulative_sizes[:, -1:], k)
    sampled_distance = distances[
        row_idx,
        order[row_idx, (cumulative_sizes <= neighbour_idx).sum(axis=1, keepdims=True)],
    ]
    # Sample a rank across all levels tied at the sampled distance, then find the level that contains it.
    ends = (sizes * (distances == sampled_distance)).cumsum(axis=1)
    rank = tiebreaker % ends[:, -1:]
    level_idx = (ends <= rank).sum(axis=1, keepdims=True)
    return (
        candidates["end"][row_idx, level_idx] - ends[row_idx, level_idx] + rank
    ).ravel()


def _values_at_ranks(packed: pa.Table, ranks: np.ndarray) -> np.ndarray:
    values, ends = (packed[name][0].values.to_numpy() for name in ("values", "ends"))
    return values[ends.searchsorted(ranks, "right")]


def _fetch_cross_bucket_values(
    pending: DataFrame, packed: DataFrame, pending_counts: Mapping[int, int]
) -> DataFrame:
    """Look up values for recipients whose donor is in another bucket. Hot buckets are salted and replicated to limit skew."""
    records = [
        {"stretch": bucket, "ways": math.ceil(count / _ROWS_PER_STRETCH)}
        for bucket, count in pending_counts.items()
    ]
    salt_counts = create_small_dataframe(
        pending.sparkSession, records, "stretch int, ways int"
    )
    group_keys = ["stretch", "part"]
    requests = dimension_join(pending, salt_counts, ["stretch"]).withColumn(
        "part", expr("pmod(hash(lot), ways)")
    )
    replicas = dimension_join(packed, salt_counts, ["stretch"]).withColumn(
        "part", expr("explode(sequence(0, ways - 1))")
    )

    def look_up_values(recipients: pa.Table, donors: pa.Table) -> pa.Table:
        return pa.table(
            {
                "row": recipients["row"],
                "value": _values_at_ranks(donors, recipients["rank"].to_numpy()),
            }
        )

    requests = requests.select(*group_keys, "rank", "row")
    replicas = replicas.select(*group_keys, "values", "ends")
    schema = pending.select("row", "value").schema
    return (
        requests.groupBy(*group_keys)
        .cogroup(replicas.groupBy(*group_keys))
        .applyInArrow(look_up_values, schema)
    )
