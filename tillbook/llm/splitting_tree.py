"""Split per-colour block quotas across shards like a random permutation, without permuting or enumerating blocks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    inline,
    least,
    lit,
    ln,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from tillbook.llm.corpus import let, uniform
from tillbook.session import get_shuffle_partitions

# Each tree node is a single row with one entry per colour (block category).
MAX_COLOURS = 1024

_LEVELS_PER_STAGE = 6


def split_quotas(quotas: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Split the ``blocks`` quota of each ``colour`` into per-``shard`` ranges with start ``first`` and length ``blocks``.

    A colour's ranges are disjoint and cover its quota, and shard totals differ by at most one.
    """
    block_range = struct(
        "colour",
        lit(0).cast("long").alias("first"),
        col("blocks").cast("long").alias("blocks"),
    )
    root = quotas.filter(col("blocks") > 0).agg(
        sort_array(collect_list(block_range)).alias("stretches")
    )
    nodes = root.select(
        lit(0).alias("shard"), lit(num_shards).alias("shards"), "stretches"
    )
    # Each node is a small row that expands into many, so set the partition count to prevent AQE coalescing.
    num_partitions = get_shuffle_partitions(quotas.sparkSession)
    for level in range((num_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(min(num_partitions, 2**level), "shard")
        nodes = nodes.select(inline(_split_node(seed))).filter(size("stretches") > 0)
    return nodes.select("shard", inline("stretches")).repartitionById(
        min(num_partitions, num_shards), "shard"
    )


def sample_hypergeometric(
    successes: Column, total: Column, draws: Column, salt: Column
) -> Column:
    """Sample how many of the ``successes`` appear in ``draws`` items drawn from ``total`` without replacement.

    Uses the Gumbel-max trick: each outcome's log-probability is derived from the previous one, and the outcome with
    the highest log-probability plus Gumbel noise is an exact sample. Outcomes far from the mean are skipped; by
    Hoeffding's bound, their combined probability is below 1e-21.
    """
    mean = draws * (successes / total)
    max_deviation = 5 * sqrt(least(successes, draws))
    lower_bound = greatest(
        lit(0), draws - (total - successes), floor(mean - max_deviation)
    )
    upper_bound = least(successes, draws, ceil(mean + max_deviation))

    def score_outcome(log_weight: Column, outcome: Column) -> Column:
        return struct(
            (log_weight - ln(-ln(uniform(salt, outcome)))).alias("amount"),
            outcome.alias("outcome"),
        )

    def update_best(acc: Column, k: Column) -> Column:
        ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (total - successes - draws + k + 1)
        )
        best = greatest(acc.best, score_outcome(acc.log_weight, k))
        return struct(
            (acc.log_weight + ln(ratio)).alias("log_weight"), best.alias("best")
        )

    initial = struct(
        lit(0.0).alias("log_weight"), score_outcome(lit(0.0), lower_bound).alias("best")
    )
    return aggregate(
        sequence(lower_bound, upper_bound), initial, update_best
    ).best.outcome


def _split_node(seed: int) -> Column:
    """Split a node into two children. A single-shard node produces an empty child and a copy of itself."""
    shard = col("shard")
    num_shards = col("shards")
    ranges = col("stretches")
    left_shards = shiftright(num_shards, 1)

    def sample_colour(urn: Column, block_range: Column) -> Column:
        """Sample one colour of a multivariate hypergeometric draw, conditional on the preceding colours."""

        def update_urn(drawn: Column) -> Column:
            return _urn_struct(
                urn.total - block_range.blocks,
                urn.draws - drawn,
                concat(urn.taken, array(drawn)),
            )

        salt = xxhash64(lit(seed), shard, num_shards, block_range.colour)
        return let(
            sample_hypergeometric(block_range.blocks, urn.total, urn.draws, salt),
            update_urn,
        )

    def build_children(left_counts: Column) -> Column:
        left = zip_with(
            ranges, left_counts, lambda r, n: _range_struct(r.colour, r["first"], n)
        )
        right = zip_with(
            ranges,
            left_counts,
            lambda r, n: _range_struct(r.colour, r["first"] + n, r.blocks - n),
        )
        return array(
            _node_struct(shard, left_shards, left),
            _node_struct(shard + left_shards, num_shards - left_shards, right),
        )

    total = aggregate(ranges, lit(0).cast("long"), lambda acc, r: acc + r.blocks)
    initial_urn = _urn_struct(
        total,
        call_function("div", total * left_shards, num_shards),
        array().cast("array<long>"),
    )
    return let(aggregate(ranges, initial_urn, sample_colour).taken, build_children)


def _urn_struct(total: Column, draws: Column, drawn_counts: Column) -> Column:
    return struct(
        total.alias("total"), draws.alias("draws"), drawn_counts.alias("taken")
    )


def _range_struct(colour: Column, start: Column, num_blocks: Column) -> Column:
    return struct(
        colour.alias("colour"), start.alias("first"), num_blocks.alias("blocks")
    )


def _node_struct(shard: Column, num_shards: Column, ranges: Column) -> Column:
    non_empty_ranges = F.filter(ranges, lambda r: r.blocks > 0)
    return struct(
        shard.alias("shard"),
        num_shards.alias("shards"),
        non_empty_ranges.alias("stretches"),
    )
