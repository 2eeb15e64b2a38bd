"""A cascade of Bloom filters: exact membership for the keys of a known universe, without a join.

The first level holds the listed keys. The second holds the first's false positives in the
universe, the third the listed keys that the second wrongly accepts, and so on until a level makes
no mistake (Larisch et al., 2017). Building and probing use only built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.workspace import prepare_lookup_table, materialize

_MIN_HASHES = 6


@dataclass(frozen=True)
class BloomFilter:
    """`size` 64-bit words, written as decimal text so that they enter a plan as one literal."""

    seed: int
    hashes: int
    size: int
    words: str = ""

    @classmethod
    def of(
        cls, keys: DataFrame, members: int, outsiders: int, seed: int
    ) -> BloomFilter:
        """A filter of `members` keys that wrongly accepts fewer than as many of `outsiders`."""
        hashes = max(_MIN_HASHES, math.ceil(math.log2(1 + outsiders / members)))
        empty = cls(seed, hashes, math.ceil(members * hashes / math.log(2) / 64))
        bits = keys.select(
            F.explode(F.transform(empty._probes(), empty._bit(F.col("key"))))
        )
        word = F.expr("bit_or(shiftleft(1L, int(col % 64)))")
        filled = dict(bits.groupBy(F.shiftright("col", 6)).agg(word).collect())
        return replace(
            empty, words=",".join(str(filled.get(at, 0)) for at in range(empty.size))
        )

    def accepts(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<long>")
        bit = self._bit(key)
        return F.forall(
            self._probes(),
            lambda probe: F.getbit(words[F.shiftright(bit(probe), 6)], bit(probe) % 64)
            == 1,
        )

    def _probes(self) -> Column:
        return F.sequence(F.lit(1), F.lit(self.hashes))

    def _bit(self, key: Column) -> Callable[[Column], Column]:
        return lambda probe: F.pmod(
            F.xxhash64(F.lit(self.seed), probe, key), F.lit(64 * self.size)
        )


@dataclass(frozen=True)
class BloomCascade:
    """Its size is a few bytes per listed key, and grows only with the logarithm of the universe."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, listed: DataFrame, universe: DataFrame) -> BloomCascade:
        """From two tables of strings `key`, in which nulls and repeats do not matter.

        The universe is scanned twice, and only keys that pass the first level are shuffled.
        """
        key = F.col("key")
        members = materialize(listed.select(key).dropna().distinct())
        others = universe.select(key).dropna()
        inside = members.count()
        outside = others.select(F.approx_count_distinct(key)).first()[0]
        levels: list[BloomFilter] = []
        while inside:
            levels.append(BloomFilter.of(members, inside, outside, seed=len(levels)))
            mistaken = others.filter(levels[-1].accepts(key))
            if len(levels) == 1:
                mistaken = mistaken.distinct().join(
                    prepare_lookup_table(members), "key", "anti"
                )
            members, others = materialize(mistaken), members
            inside, outside = members.count(), inside
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed; null is not. Other keys may be misjudged."""
        listed = F.lit(False)
        for level in reversed(self.levels):
            listed = level.accepts(key) & ~listed
        return key.isNotNull() & listed
