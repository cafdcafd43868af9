"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Slot counts differ by at most one between shards, and adding or removing a shard reassigns few unrelated rows.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 2**21


def generate_shard_names(count: int) -> list[str]:
    """Return ``count`` shard names. Existing names stay the same when the count increases."""
    return [f"shard-{index:05d}" for index in range(count)]


def build_lookup_table(shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> list[str]:
    """Return the shard for each slot. Each shard gets its next preferred free slot, round-robin in name order."""
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(
            f"the number of slots must be a prime of at most {MAX_SLOTS}, not {slots}"
        )
    if not 0 < len(shards) == len(set(shards)) <= slots:
        raise ValueError(
            f"between 1 and {slots} shards with different names are needed"
        )
    shard_by_slot: dict[int, str] = {}
    round_robin = cycle(
        [(shard, _slot_permutation(shard, slots)) for shard in sorted(shards)]
    )
    for shard, preferences in islice(round_robin, slots):
        shard_by_slot[
            next(slot for slot in preferences if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(slots)]


def _slot_permutation(shard: str, slots: int) -> Iterator[int]:
    """Return a slot permutation seeded only by the shard name. The table size is prime, so any step visits every slot."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    step = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + i * step) % slots for i in range(slots))


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: Sequence[str] = ("doc_id",),
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add a ``slot`` column, hashed from the key, and the corresponding ``shard`` column, without a shuffle.

    The lookup table is broadcast and has at most ``MAX_SLOTS`` rows. Rows with equal keys, including null keys, get the
    same shard. Text affects the assignment only if it is part of the key. Empty input gives empty output. Existing
    ``slot`` and ``shard`` columns are replaced.
    """
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({"slot": range(slots), "shard": build_lookup_table(shards, slots)})
    )
    hashed_df = df.withColumn("slot", pmod(xxhash64(*key), lit(slots))).drop("shard")
    return hashed_df.join(
        broadcast(lookup_df), hashed_df["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory, partitioned by shard, and read it back.

    The rebalance hint splits large shards across tasks, so a skewed key does not stall the job.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
