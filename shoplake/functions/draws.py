"""Deterministic pseudo-random values for synthetic data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.schemas import MONEY_TYPE


def format_serial_id(prefix: str, number: Column) -> Column:
    """Build an ID from a prefix and a number, such as `user7`."""
    return F.concat(F.lit(prefix), number.cast("string"))


@dataclass(frozen=True)
class DeterministicRandom:
    """Generates uniform random values by hashing a seed, a row's serial number and a label.

    Unlike `rand`, the results do not depend on partitioning or task retries.
    Values generated with different labels are independent.
    """

    seed: int
    serial: Column

    def integer(self, label: str, low: int, high: int) -> Column:
        """Return a random integer between `low` and `high`, inclusive."""
        return (
            F.pmod(
                F.xxhash64(F.lit(f"{self.seed}/{label}"), self.serial), high - low + 1
            )
            + low
        )

    def money(self, label: str, low: int, high: int) -> Column:
        """Return a random amount between `low` and `high`, with two decimal places."""
        return (
            self.integer(label, low * 100, high * 100).cast("decimal(12,0)") / 100
        ).cast(MONEY_TYPE)

    def choice(self, label: str, values: Sequence[str]) -> Column:
        """Return a random element of `values`."""
        return F.element_at(
            F.lit(list(values)), self.integer(label, 1, len(values)).cast("int")
        )
