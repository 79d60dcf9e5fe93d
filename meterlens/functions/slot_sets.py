"""A 128-bit bitset of one day's quarter-hour slots, stored in two ``BIGINT`` columns.

Unlike a distinct count, the bitset is built in a single aggregation, and bitsets from different
batches can be merged with ``bit_or``. A slot's bit index is its quarter-hour number since the epoch
modulo 128, which is unique within any local day, including 25-hour DST days.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlens.constants import QUARTER_HOUR
from meterlens.functions import ColumnOrName
from meterlens.functions.clock import count_intervals

SLOT_SET_COLUMNS = ("slots_low", "slots_high")


def single_slot_set(epoch: ColumnOrName) -> dict[str, Column]:
    """Return the bitset columns with only the bit for this timestamp's slot set."""
    bit_index = F.pmod(count_intervals(epoch, QUARTER_HOUR), 128).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    return {
        name: F.when(count_intervals(bit_index, 64) == word_index, mask).otherwise(0)
        for word_index, name in enumerate(SLOT_SET_COLUMNS)
    }


def collect_slots(epoch: ColumnOrName) -> list[Column]:
    """Return the aggregate expressions that build a group's slot bitset."""
    return [F.bit_or(mask).alias(name) for name, mask in single_slot_set(epoch).items()]


def count_slots() -> Column:
    """Return the number of slots set in a row's bitset."""
    low, high = SLOT_SET_COLUMNS
    return (F.bit_count(low) + F.bit_count(high)).cast("long")


def has_slot(epoch: ColumnOrName) -> Column:
    """Return whether a row's bitset contains the slot of ``epoch``, which must be on the same day."""
    low, high = (
        F.col(name).bitwiseAND(mask) for name, mask in single_slot_set(epoch).items()
    )
    return (low != 0) | (high != 0)
