"""Aggregates with small, fixed-size state."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    bit_or,
    call_function,
    getbit,
    lit,
    shiftright,
    when,
)


def collect_set_in_domain(value: Column, domain: Sequence) -> Column:
    """Collect a group's distinct values that belong to `domain` into an array, in domain order.

    The state is a bitmask with one bit per domain value. Unlike `collect_set`, this supports Spark's hash
    aggregation, which avoids sorting the input when there are very many groups.
    """
    if not domain:
        return array_repeat(F.max(value), 0)
    domain_array = lit(list(domain))
    position = array_position(domain_array, value) - 1
    bit = call_function("shiftleft", lit(1).cast("long"), (position % 64).cast("int"))
    bitmasks = array(
        *(
            bit_or(when(shiftright(position, 6) == word_idx, bit))
            for word_idx in range(len(domain) // 64 + 1)
        )
    )
    return F.filter(
        domain_array, lambda _, i: getbit(bitmasks[shiftright(i, 6)], i % 64) == 1
    )
