"""The directory of an extendible hash index (Fagin, Nievergelt, Pippenger and Strong, 1979).

The leading bits of a key select a directory slot, and each slot points to a bucket. A bucket over
capacity is split on one more bit. If its local depth already equals the global depth, the directory
doubles first. Spark aggregates the loads; only the directory itself is kept on the driver.
"""

from __future__ import annotations

import json
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The directory is broadcast and is capped at 2**MAX_DEPTH slots.
MAX_DEPTH = 20
# Each pass aggregates loads using this many more prefix bits than uniformly distributed keys would need.
SPARE_BITS = 3


class Bucket(NamedTuple):
    """The range of keys whose leading `depth` bits equal `prefix`."""

    prefix: int
    depth: int

    def slots(self, depth: int) -> slice:
        """Return the slice this bucket covers in a list indexed by `depth`-bit prefixes."""
        return slice(
            self.prefix << (depth - self.depth),
            (self.prefix + 1) << (depth - self.depth),
        )


class Directory:
    """Maps keys of `key_bits` bits to buckets, starting with a single bucket for all keys."""

    def __init__(self, key_bits: int):
        self.key_bits = key_bits
        self.depth = 0
        self.slots = [Bucket(0, 0)]

    @property
    def buckets(self) -> list[Bucket]:
        """The distinct buckets in key order."""
        return [bucket for bucket, _ in groupby(self.slots)]

    def split(self, bucket: Bucket) -> list[Bucket]:
        """Replace a bucket with its two halves, and return them."""
        if bucket.depth == self.depth:
            self.slots = [entry for entry in self.slots for _ in range(2)]
            self.depth += 1
        halves = [Bucket(2 * bucket.prefix + bit, bucket.depth + 1) for bit in range(2)]
        for half in halves:
            self.slots[half.slots(self.depth)] = [half] * (
                1 << (self.depth - half.depth)
            )
        return halves

    def grow(self, loads: DataFrame, total: int, capacity: int) -> None:
        """Split buckets until each fits within `capacity` or reaches the maximum depth.

        `loads` has the columns (key, load), and its loads sum to at most `total`.
        """
        max_depth = min(MAX_DEPTH, self.key_bits)
        pending = self.buckets
        depth = max(self.depth, (total // capacity).bit_length())
        while pending:
            depth = min(depth + SPARE_BITS, max_depth)
            slot_loads = [0] * (1 << depth)
            for slot, load in (
                loads.groupBy(self._leading_bits(F.col("key"), depth))
                .sum("load")
                .collect()
            ):
                slot_loads[slot] = load
            deferred = []
            while pending:
                bucket = pending.pop()
                if bucket.depth > depth:
                    deferred.append(bucket)
                elif (
                    bucket.depth < max_depth
                    and sum(slot_loads[bucket.slots(depth)]) > capacity
                ):
                    pending += self.split(bucket)
            pending = deferred

    def slot_of(self, key: Column) -> Column:
        """Return the directory slot for a key."""
        return self._leading_bits(key, self.depth)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table that maps each `slot` to its `bucket` id."""
        bucket_ids = {
            bucket: bucket_id for bucket_id, bucket in enumerate(self.buckets)
        }
        slot_buckets = F.from_json(
            F.lit(json.dumps([bucket_ids[bucket] for bucket in self.slots])),
            "array<int>",
        )
        return spark.range(1, numPartitions=1).select(
            F.posexplode(slot_buckets).alias("slot", "bucket")
        )

    def _leading_bits(self, key: Column, depth: int) -> Column:
        return F.shiftright(key, self.key_bits - depth).cast("int")
