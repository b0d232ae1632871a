"""Traverse each run's pagination chain without collecting the whole run in one task.

Cursors only point forward, so the pages of a long run are partitioned into blocks by position, and
each block is traversed independently. Every path through a block is first reduced to one skip link.
The skip links form a shorter chain, which is traversed recursively to find each block's entry
position. A block holds a bounded number of pages, so the work is linear in the pages of a run.
"""

from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from cubemill.cluster import truncate_lineage
from cubemill.operators.joins import sort_merge_join
from cubemill.protocol import FIRST_POSITION
from cubemill.schemas import RUN_KEY

BLOCK_PAGES = 512
_ALL_POSITIONS = 2**63 - 1
_BLOCK_KEY = (*RUN_KEY, "block")


def traverse_page_chains(pages: DataFrame, block_pages: int = BLOCK_PAGES) -> DataFrame:
    """Return the pages reachable from position 1, each with its cell offset in ``cells_before``.

    ``pages`` has one row per run and ``start_position``, with its ``cell_count`` and a
    ``next_position`` that is either greater or null. It is read several times. Extra columns are
    passed through and should be small.
    """
    run_stats = pages.groupBy(*RUN_KEY).agg(
        F.count("*").alias("pages"), F.max("start_position").alias("last")
    )
    last_position = (
        run_stats.filter(col("pages") > block_pages).agg(F.max("last")).first()[0] or 0
    )
    candidate_sizes = (block_pages**level for level in count(1))
    block_sizes = [
        *takewhile(lambda size: size <= last_position, candidate_sizes),
        _ALL_POSITIONS,
    ]
    return _find_reachable_links(pages, block_sizes)


def _find_reachable_links(links: DataFrame, block_sizes: list[int]) -> DataFrame:
    block_size = block_sizes[0]
    larger_sizes = block_sizes[1:]
    payload_columns = [
        name for name in links.columns if name not in (*RUN_KEY, "start_position")
    ]
    blocks = links.groupBy(
        *RUN_KEY, _block_id("start_position", block_size).alias("block")
    ).agg(
        sort_array(collect_list(struct("start_position", *payload_columns))).alias(
            "links"
        )
    )
    if larger_sizes:
        entries = _find_reachable_links(
            truncate_lineage(_build_skip_links(links, blocks, block_size)), larger_sizes
        ).select(
            *RUN_KEY,
            _block_id("start_position", block_size).alias("block"),
            col("start_position").alias("entry"),
            "cells_before",
        )
        blocks_with_entry = sort_merge_join(blocks, entries, _BLOCK_KEY)
    else:
        blocks_with_entry = blocks.withColumns(
            {"entry": lit(FIRST_POSITION), "cells_before": lit(0)}
        )

    def is_reachable(link: Column) -> Column:
        position = link["start_position"]
        is_skipped = array_contains("walk.skipped", position)
        return position.between(col("entry"), col("walk.last")) & ~is_skipped

    reachable_links = blocks_with_entry.withColumn(
        "walk", _traverse_block(note_skipped=True)
    ).select(*_BLOCK_KEY, "cells_before", inline(F.filter("links", is_reachable)))
    cumulative_cells = F.sum("cell_count").over(
        Window.partitionBy(*_BLOCK_KEY).orderBy("start_position")
    )
    cells_before = col("cells_before") + cumulative_cells - col("cell_count")
    return reachable_links.withColumn("cells_before", cells_before).drop("block")


def _build_skip_links(
    links: DataFrame, blocks: DataFrame, block_size: int
) -> DataFrame:
    """Build one link from each possible entry position of a block to its exit position."""
    exits_block = _block_id("next_position", block_size) != _block_id(
        "start_position", block_size
    )
    possible_entries = array(
        when(col("start_position") == FIRST_POSITION, col("start_position")),
        when(exits_block, col("next_position")),
    )
    entries = (
        links.select(*RUN_KEY, explode(array_compact(possible_entries)).alias("entry"))
        .distinct()
        .withColumn("block", _block_id("entry", block_size))
    )
    traversed = sort_merge_join(blocks, entries, _BLOCK_KEY).withColumn(
        "walk", _traverse_block(note_skipped=False)
    )
    exit_position = when(
        _block_id("walk.wanted", block_size) > col("block"), col("walk.wanted")
    )
    return traversed.select(
        *RUN_KEY,
        col("entry").alias("start_position"),
        exit_position.alias("next_position"),
        col("walk.cells").alias("cell_count"),
    )


def _traverse_block(note_skipped: bool) -> Column:
    """Traverse a block's sorted ``links`` in a single pass, starting at ``entry``."""

    def step(acc: Column, link: Column) -> Column:
        position = link["start_position"]
        advanced_state = (
            acc.withField("wanted", link["next_position"])
            .withField("last", position)
            .withField("cells", acc["cells"] + link["cell_count"])
        )
        is_skipped = (position > col("entry")) & (position < acc["wanted"])
        skipped_state = acc.withField("skipped", array_append(acc["skipped"], position))
        next_state = when(position == acc["wanted"], advanced_state)
        return (
            next_state.when(is_skipped, skipped_state) if note_skipped else next_state
        ).otherwise(acc)

    state_schema = (
        "struct<wanted: bigint, last: bigint, cells: bigint, skipped: array<bigint>>"
    )
    initial_state = struct(col("entry"), lit(None), lit(0), array()).cast(state_schema)
    return aggregate("links", initial_state, step)


def _block_id(position_column: str, block_size: int) -> Column:
    return expr(f"{position_column} div {block_size}")
