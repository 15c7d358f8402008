"""Merge the top hits of each shard into a global ranking, the final step of a sharded search."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolscope.llm.frames import settle
from poolscope.runtime import union_all

BLOCKS_PER_WAVE = 8


def merge_top_k(hits: DataFrame, id_column: str, k: int) -> DataFrame:
    """Return ``query_id``, ``rank``, ``id_column`` and ``score`` for each query's top ``k`` hits.

    Ties are broken by ascending id. Spark also applies the limit before the shuffle, so a task
    emits at most ``k`` rows per query regardless of how many shards it searched.
    """
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)
    rank = F.row_number().over(rank_window).alias("rank")
    return hits.select("query_id", rank, id_column, "score").filter(F.col("rank") <= k)


def search_in_waves(
    search: Callable[[range], DataFrame], n_blocks: int, blocks_per_wave: int
) -> DataFrame:
    """Call ``search`` on one range of query blocks (a wave) at a time and union the rankings.

    Each block needs its own copy of the shards. To keep disk usage from growing with the number of
    queries, a wave's rankings are materialised and its shuffle files freed before the next starts.
    """
    if blocks_per_wave < 1:
        raise ValueError("blocks_per_wave must be at least 1")
    blocks = range(n_blocks)
    *earlier_waves, last_wave = (
        blocks[i : i + blocks_per_wave] for i in blocks[::blocks_per_wave]
    )
    rankings = [settle(search(wave), "rankings", bulky=True) for wave in earlier_waves]
    return union_all([*rankings, search(last_wave)])
