"""Blocked Bloom filters, built and probed using only DataFrame operations.

A key's 64-bit hash selects one block, and one cell in each of the block's four lanes. The cells of a block are the
bits of one integer, and consecutive blocks are packed into an array called a page. Each probe is therefore a single
lookup, and the broadcast table takes little more memory than the filter's bits.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeloom.llm.groups import materialize
from ridgeloom.runtime import memory_budget

LANES = 4
CELLS_PER_LANE = 15
COUNTER_BITS = 4
# This load factor gives a false positive rate of about 1%.
KEYS_PER_BLOCK = 4
PAGE_BLOCKS = 64
# Memory used by one page in the hash table of a broadcast join.
PAGE_BYTES = 8 * PAGE_BLOCKS + 64


def _block_count(num_keys: int) -> int:
    return 1 << (num_keys // KEYS_PER_BLOCK).bit_length()


def _block_index(key: Column, num_blocks: int) -> Column:
    return key.bitwiseAND(num_blocks - 1)


def _address(key: Column, num_blocks: int) -> tuple[Column, Column]:
    """Return the page index of a key's block and the block's slot within that page."""
    block = _block_index(key, num_blocks)
    return F.call_function("div", block, F.lit(PAGE_BLOCKS)), (
        block % PAGE_BLOCKS
    ).cast("int")


def _cell_index(key: Column, lane: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(lane)), F.lit(CELLS_PER_LANE)).cast("int")


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def _mask(key: Column) -> Column:
    return reduce(
        operator.add,
        (_bit(_cell_index(key, lane) + lane * CELLS_PER_LANE) for lane in range(LANES)),
    )


def _duplicate_mask(lane: int) -> Column:
    """Return a bitmask of the lane's cells with a count above 1, or of all its cells if a counter may have overflowed."""
    high_bits_mask = 2**COUNTER_BITS - 2
    cells_sql = " + ".join(
        f"if((counters{lane} & {high_bits_mask << cell * COUNTER_BITS}L) = 0, 0L, {1 << cell}L)"
        for cell in range(CELLS_PER_LANE)
    )
    return F.expr(
        f"if(load >= {2**COUNTER_BITS}, {2**CELLS_PER_LANE - 1}L, {cells_sql})"
    )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter backed by a materialized `bloom_page, bloom_blocks` table that fits the memory budget."""

    table: DataFrame
    blocks: int

    @classmethod
    def of_keys(cls, df: DataFrame, key: Column) -> "BloomFilter":
        """Build a filter containing every value of the 64-bit hash `key` in the materialized `df`."""
        num_blocks = _block_count(df.count())
        by_block = df.groupBy(_block_index(key, num_blocks).alias("bloom_block"))
        return cls._within_budget(
            by_block.agg(F.bit_or(_mask(key)).alias("bloom_cells")), num_blocks
        )

    @classmethod
    def of_repeats(cls, df: DataFrame, key: Column) -> "BloomFilter":
        """Build a filter containing every duplicated value of the 64-bit hash `key` in the materialized `df`.

        It is derived from a counting Bloom filter whose small counters are packed into one sum per lane. Partial
        aggregation means that even a heavily skewed key shuffles only one row per task.
        """
        num_blocks = _block_count(df.count())
        counters_df = df.groupBy(
            _block_index(key, num_blocks).alias("bloom_block")
        ).agg(
            F.count("*").alias("load"),
            *(
                F.try_sum(_bit(_cell_index(key, lane) * COUNTER_BITS)).alias(
                    f"counters{lane}"
                )
                for lane in range(LANES)
            ),
        )
        lanes_df = counters_df.select(
            "bloom_block", F.array(*map(_duplicate_mask, range(LANES))).alias("lanes")
        )
        cells = reduce(
            operator.add,
            (
                F.shiftleft(F.col("lanes")[lane], lane * CELLS_PER_LANE)
                for lane in range(LANES)
            ),
        )
        blocks_df = lanes_df.filter(F.array_min("lanes") > 0).select(
            "bloom_block", cells.alias("bloom_cells")
        )
        return cls._within_budget(blocks_df, num_blocks)

    @classmethod
    def _within_budget(cls, table: DataFrame, num_blocks: int) -> "BloomFilter":
        """Pack blocks into pages, merging them if over budget. Merging adds false positives, never false negatives."""
        max_pages = max(1, memory_budget(table.sparkSession) // PAGE_BYTES)
        num_blocks = min(num_blocks, PAGE_BLOCKS << (max_pages.bit_length() - 1))
        page, slot = _address(F.col("bloom_block"), num_blocks)
        slots_df = table.select(
            page.alias("bloom_page"), slot.alias("slot"), "bloom_cells"
        ).repartition("bloom_page")
        merged_df = slots_df.groupBy("bloom_page", "slot").agg(
            F.bit_or("bloom_cells").alias("cells")
        )
        pages_df = merged_df.groupBy("bloom_page").agg(
            F.expr("map_from_entries(collect_list((slot, cells))) AS filled")
        )
        dense_page_sql = f"transform(sequence(0, {PAGE_BLOCKS - 1}), slot -> coalesce(filled[slot], 0)) AS bloom_blocks"
        return cls(
            materialize(pages_df.selectExpr("bloom_page", dense_page_sql), "bloom"),
            num_blocks,
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df`, without a shuffle, into rows whose `key` may be in the filter and rows where it definitely is not."""
        page, slot = _address(key, self.blocks)
        joined_df = df.join(
            F.broadcast(self.table), page == F.col("bloom_page"), "left"
        )
        might_contain = (
            F.bitwise_not(F.coalesce(F.get("bloom_blocks", slot), F.lit(0))).bitwiseAND(
                _mask(key)
            )
            == 0
        )
        return joined_df.filter(might_contain).select(*df.columns), joined_df.filter(
            ~might_contain
        ).select(*df.columns)
