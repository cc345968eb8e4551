"""Bloom filters and exact filter cascades, implemented with built-in Spark functions only."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    bool_or,
    col,
    conv,
    exists,
    explode,
    floor,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    substring,
    transform,
    xxhash64,
)

from marginwise.session import materialize_table

MAX_FILTER_BYTES = 16 << 20
_CHUNK_BYTES = 4096


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set that allows false positives but no false negatives.

    The filter is sent to executors as a literal in the query plan, so its size is capped at
    ``MAX_FILTER_BYTES``. Exceeding its capacity only increases the false positive rate.
    """

    bits: bytes
    probes: int
    seed: int

    @classmethod
    def of(
        cls, keys_df: DataFrame, count: int, error_rate: float, seed: int = 0
    ) -> BloomFilter:
        """Build a filter from a single-column DataFrame of ``count`` keys."""
        optimal_size = math.ceil(-count * math.log(error_rate) / math.log(2) ** 2 / 8)
        size = min(max(optimal_size, 8), MAX_FILTER_BYTES)
        optimal_probes = min(
            8 * size / max(count, 1) * math.log(2), -math.log2(error_rate)
        )
        probes = max(round(optimal_probes), 1)

        key_hash = xxhash64(lit(seed), keys_df[0])
        bit_indices = transform(
            _sequence_up_to(probes), lambda probe: _place(key_hash, probe, size)
        )
        chunks_df = (
            keys_df.select(explode(bit_indices).alias("place"))
            .groupBy(floor(col("place") / (8 * _CHUNK_BYTES)))
            .agg(bitmap_construct_agg(col("place") % (8 * _CHUNK_BYTES)))
        )
        bits = bytearray(size + _CHUNK_BYTES)
        for chunk_index, chunk in chunks_df.collect():
            bits[chunk_index * _CHUNK_BYTES : (chunk_index + 1) * _CHUNK_BYTES] = chunk
        return cls(bytes(bits[:size]), probes, seed)

    def might_contain(self, key: Column) -> Column:
        def is_bit_set(index: Column) -> Column:
            byte = substring(lit(self.bits), shiftright(index, 3).cast("int") + 1, 1)
            return (
                getbit(conv(F.hex(byte), 16, 10).cast("int"), (index % 8).cast("int"))
                == 1
            )

        def all_bits_set(key_hash: Column) -> Column:
            size = len(self.bits)
            return forall(
                _sequence_up_to(self.probes),
                lambda probe: is_bit_set(_place(key_hash, probe, size)),
            )

        # Bind the hash through a single-element array to avoid recomputing it for every probe.
        return exists(array(xxhash64(lit(self.seed), key)), all_bits_set)


@dataclass(frozen=True)
class FilterCascade:
    """A Bloom filter cascade that tests exact set membership for keys in a known universe.

    The first level stores the member keys, the second the non-members that match the first, the
    third the members that match the second, and so on until a level has no false positives
    (Larisch et al., "CRLite", 2017).
    """

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls, members_df: DataFrame, universe_df: DataFrame, error_rate: float = 0.01
    ) -> FilterCascade:
        """Build the cascade from two single-column DataFrames, which may contain duplicate keys.

        The first level is sized to produce about as many false positives as there are members.
        Only that many non-members are shuffled, and the cascade grows linearly with the member
        count but only logarithmically with the size of the universe.
        """
        members_df = members_df.toDF("key")
        universe_df = universe_df.toDF("key")
        key, is_member = col("key"), col("listed")
        count = members_df.count()
        if not count:
            return cls(())
        levels = [
            BloomFilter.of(
                members_df, count, min(error_rate, count / (universe_df.count() + 1))
            )
        ]
        matched_df = universe_df.filter(levels[0].might_contain(key))
        candidates_df = materialize_table(
            members_df.withColumn("listed", lit(True))
            .union(matched_df.withColumn("listed", lit(False)))
            .groupBy("key")
            .agg(bool_or("listed").alias("listed"))
        )
        while True:
            false_positives_df = candidates_df.filter(
                is_member == (len(levels) % 2 == 0)
            ).select("key")
            count = false_positives_df.count()
            if not count:
                return cls(tuple(levels))
            levels.append(
                BloomFilter.of(false_positives_df, count, error_rate, seed=len(levels))
            )
            candidates_df = candidates_df.filter(levels[-1].might_contain(key))

    def contains(self, key: Column) -> Column:
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member


def _sequence_up_to(count: int) -> Column:
    return sequence(lit(1), lit(count))


def _place(key_hash: Column, probe: Column, size: int) -> Column:
    return pmod(xxhash64(key_hash, probe), lit(8 * size))
