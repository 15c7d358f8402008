"""Distributed running sums and ranks that avoid processing a whole group in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from poolscope.functions.columns import window_by
from poolscope.functions.numbers import WIDE_DECIMAL, decimal_literal
from poolscope.runtime import materialize

BLOCK_BITS = 14
BLOCK_ROW_BITS = 9
# Wide integers are summed as separate high and low parts, because a block subtotal can overflow
# even when every running sum fits.
_LOW_PART_MODULUS = 10**20


def running_sums(
    ticks: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, str],
    tiebreakers: Sequence[Column] = (),
) -> DataFrame:
    """Add running sums per ``keys``, ordered by ``tick_index`` and including the current row.

    ``sums`` maps each output column to its source column. Nulls are skipped, and a sum is null
    until the first non-null value. The job fails on overflow only if a running sum itself exceeds
    38 digits. Keys must not be null.

    Each curve is split into blocks of ``2^BLOCK_BITS`` ticks, which are summed independently and
    offset by the total of the preceding blocks. With one row per tick, this bounds the window size.
    """
    return _running_sums_by_block(
        ticks.withColumn("block", _tick_block()), keys, sums, tiebreakers
    )


def with_next_tick(ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``next_tick``, the next ``tick_index`` per ``keys``, using blocks to bound window size."""
    block_keys = [*keys, "block"]
    blocks = ticks.withColumn("block", _tick_block())
    next_block_start = F.lead(F.min("tick_index")).over(
        window_by(keys).orderBy("block")
    )
    next_in_block = F.lead("tick_index").over(
        window_by(block_keys).orderBy("tick_index")
    )
    boundaries = blocks.groupBy(*block_keys).agg(next_block_start.alias("next_first"))
    return blocks.join(boundaries, block_keys).select(
        *ticks.columns, F.coalesce(next_in_block, "next_first").alias("next_tick")
    )


def cumulative_liquidity(ticks: DataFrame, pool_column: str) -> DataFrame:
    """Compute the depth curve of one snapshot: ``active_liquidity`` at each row of ``ticks``.

    Rows with the same tick index are kept separate and ordered by ascending net liquidity. Rows
    with a null index get null. A tick can have any number of rows here, so all rows are sorted and
    split into blocks of ``2^BLOCK_ROW_BITS``. Only one total per block is then carried forward.
    """
    net_liquidity = ticks.selectExpr(
        pool_column, "tick_index", "if(tick_index IS NULL, NULL, liquidity_net) AS net"
    )
    tiebreakers = [F.asc_nulls_last("net")]
    # Block IDs depend on sampled range boundaries, so materialize to keep them stable on retries.
    block_id = F.shiftright(F.monotonically_increasing_id(), BLOCK_ROW_BITS)
    blocks = net_liquidity.orderBy(pool_column, "tick_index", *tiebreakers).withColumn(
        "block", block_id
    )
    blocks = materialize(blocks, "blocks")
    return _running_sums_by_block(
        blocks, [pool_column], {"active_liquidity": "net"}, tiebreakers
    ).drop("net")


def global_rank(
    df: DataFrame, order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Add ``output_column``, a global 1-based row number ordered by ``order_by``.

    Rows are range-partitioned, numbered per partition and offset by the row count of the preceding
    partitions. Range boundaries are sampled, so partitions are materialized to keep them stable
    across retries.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", F.spark_partition_id()),
        "ranges",
    )
    # Collects only one row per partition.
    counts = dict(partitioned.groupBy("range_no").count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
    )
    offset = F.expr(
        f"array({', '.join(f'{num_rows}L' for num_rows in offsets)})[range_no]"
    )
    local_rank = F.row_number().over(Window.partitionBy("range_no").orderBy(*order_by))
    return partitioned.select(*df.columns, (offset + local_rank).alias(output_column))


def _tick_block() -> Column:
    return F.expr(f"coalesce(tick_index >> {BLOCK_BITS}, 0)")


def _running_sums_by_block(
    df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, str],
    tiebreakers: Sequence[Column],
) -> DataFrame:
    """Compute ``running_sums`` using a ``block`` column that is non-decreasing along each curve."""
    block_keys = [*keys, "block"]
    modulus = decimal_literal(_LOW_PART_MODULUS)
    terms = {}
    types = {name: df.schema[source].dataType for name, source in sums.items()}
    decimal_columns = [name for name in sums if isinstance(types[name], DecimalType)]
    for name, source in sums.items():
        terms[name] = (
            F.col(source) % modulus if name in decimal_columns else F.col(source)
        )
        if name in decimal_columns:
            terms[f"high_{name}"] = F.call_function("div", source, modulus).cast(
                "decimal(19,0)"
            )

    prior_blocks = (
        window_by(keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = df.groupBy(*block_keys).agg(
        *(
            F.sum(F.sum(term)).over(prior_blocks).alias(f"carry_{name}")
            for name, term in terms.items()
        )
    )
    local_window = (
        window_by(block_keys)
        .orderBy("tick_index", *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def add_block_offset(name: str) -> Column:
        offset = F.col(f"carry_{name}")
        local_sum = F.col(f"local_{name}")
        return F.coalesce(offset + local_sum, offset, local_sum)

    def combine_high_low(name: str) -> Column:
        low, high = F.col(name), F.col(f"high_{name}")
        # Move the quotient one step toward zero so the product fits whenever the total does.
        quotient = high + F.call_function("div", low, modulus)
        quotient -= F.signum(quotient).cast("int")
        value = (quotient * modulus + (low + (high - quotient) * modulus)).cast(
            WIDE_DECIMAL
        )
        # Outside ANSI mode an overflow returns null instead of failing.
        checked = F.coalesce(value, F.raise_error(f"{name} overflows 38 digits"))
        return F.when(low.isNotNull(), checked)

    return (
        df.join(block_offsets, block_keys)
        .withColumns(
            {
                f"local_{name}": F.sum(term).over(local_window)
                for name, term in terms.items()
            }
        )
        .withColumns({name: add_block_offset(name) for name in terms})
        .withColumns({name: combine_high_low(name) for name in decimal_columns})
        .select(*df.drop("block").columns, *sums)
    )
