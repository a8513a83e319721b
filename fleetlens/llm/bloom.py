"""A cascade of Bloom filters: exact membership for the keys of a known universe (Larisch et al., 2017).

The first level encodes the listed keys. The second encodes the other keys of the universe that the first lets
through, the third the listed keys that the second lets through, and so on until a level makes no mistake. The
levels shrink geometrically, so they take a few bytes per listed key in all, however long the keys are. They are
built and consulted by SQL functions alone.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.documents import bind_once
from fleetlens.storage import Materializer

# The first level faces the whole universe and lets one key in 4,000 through; the others one in 64.
FIRST_PROBES = 12
_LATER_PROBES = 6
# Enough for fifteen million listed keys.
_MAX_FILTER_BYTES = 32 << 20


@dataclass(frozen=True)
class _BloomFilter:
    seed: int
    probes: int
    n_words: int
    words_json: str = ""

    @classmethod
    def of(cls, keys: DataFrame, count: int, seed: int, probes: int) -> _BloomFilter:
        shape = cls(seed, probes, math.ceil(count * probes / math.log(2) / 64))
        if 8 * shape.n_words > _MAX_FILTER_BYTES:
            raise ValueError(
                f"{count} keys are too many for a filter that every task holds"
            )
        bits = keys.select(
            F.explode(F.array(*shape._positions(F.col("key")))).alias("bit")
        )
        words = dict(
            bits.groupBy(F.expr("bit DIV 64"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
            .collect()
        )
        return cls(
            seed,
            probes,
            shape.n_words,
            json.dumps([words.get(index, 0) for index in range(shape.n_words)]),
        )

    def may_hold(self, key: Column) -> Column:
        def all_set(words: Column) -> Column:
            tests = (
                bind_once(
                    position,
                    lambda bit: F.getbit(F.get(words, F.shiftright(bit, 6)), bit % 64)
                    == 1,
                )
                for position in self._positions(key)
            )
            return reduce(and_, tests)

        # Catalyst folds the text into one array constant, which a column per word would take far longer to give.
        return bind_once(F.from_json(F.lit(self.words_json), "array<bigint>"), all_set)

    def _positions(self, key: Column) -> list[Column]:
        hashes = (
            F.xxhash64(F.lit(self.seed), F.lit(probe), key)
            for probe in range(self.probes)
        )
        return [F.pmod(value, 64 * self.n_words).cast("int") for value in hashes]


@dataclass(frozen=True)
class BloomFilterCascade:
    levels: tuple[_BloomFilter, ...]

    @classmethod
    def build(
        cls,
        listed: DataFrame,
        universe: DataFrame,
        keep: Materializer,
        first_probes: int = FIRST_PROBES,
    ) -> BloomFilterCascade:
        """Encode the ``key`` column of ``listed`` exactly for every ``key`` of ``universe``; both may repeat keys.

        The universe is read once, and only what passes the first level is shuffled.
        """
        levels: list[_BloomFilter] = []
        encoded = keep(listed.select("key").distinct())
        opposed = None
        while count := encoded.count():
            probes = min(first_probes, _LATER_PROBES) if levels else first_probes
            levels.append(_BloomFilter.of(encoded, count, len(levels), probes))
            passes = levels[-1].may_hold(F.col("key"))
            if opposed is None:
                mistaken = _subtract_keys(
                    universe.select("key").filter(passes), encoded
                )
            else:
                mistaken = opposed.filter(passes)
            encoded, opposed = keep(mistaken), encoded
        return cls(tuple(levels))

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed: the first level that lacks it says which kind it is not."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            answer = F.when(level.may_hold(key), answer).otherwise(depth % 2 == 1)
        return answer


def _subtract_keys(keys: DataFrame, others: DataFrame) -> DataFrame:
    both = keys.withColumn("is_other", F.lit(False)).union(
        others.withColumn("is_other", F.lit(True))
    )
    return (
        both.groupBy("key")
        .agg(F.bool_or("is_other").alias("is_other"))
        .filter("NOT is_other")
        .select("key")
    )
