"""Deterministic, hash-based random column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, pmod, when, xxhash64

_FRACTION_STEPS = 2**53


@dataclass(frozen=True)
class DeterministicRandom:
    """Random values that depend only on the seed, the row's ``key`` column and a stream ``name``.

    Unlike ``rand()``, they are stable across repartitioning and task retries. Streams with
    different names are independent.
    """

    seed: int
    key: str

    def below(self, name: str, bound: Column | int) -> Column:
        """Return a random integer in ``[0, bound)``."""
        return pmod(xxhash64(lit(f"{self.seed}/{name}"), self.key), lit(bound))

    def between(self, name: str, low: int, high: int) -> Column:
        """Return a random integer from ``low`` to ``high``, inclusive."""
        return self.below(name, high - low + 1) + low

    def fraction(self, name: str) -> Column:
        """Return a random double in ``[0, 1)``."""
        return self.below(name, _FRACTION_STEPS) / _FRACTION_STEPS

    def choice(self, name: str, values: Sequence) -> Column:
        """Sample one of ``values`` uniformly."""
        return get(lit(list(values)), self.below(name, len(values)).cast("int"))

    def weighted(self, name: str, weights: Mapping[object, int]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its integer weight."""
        sample = self.below(name, sum(weights.values()))
        thresholds = accumulate(weights.values())
        return coalesce(
            *(
                when(sample < threshold, value)
                for value, threshold in zip(weights, thresholds)
            )
        )
