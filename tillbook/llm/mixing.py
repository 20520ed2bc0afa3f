"""Sample sources to target weights and shard the resulting mixture, using only built-in Spark functions.

1. Each source gets a target word count: its weighted share of the volume, capped by the epoch limit.
2. A source is repeated for as many full epochs as fit its target, then sampled in random order until it is met.
3. Each source's sample is permuted and split into blocks. The block count is the source's exact quota.
4. A binary tree over the shards splits the quotas. Each node assigns its left subtree exactly as many blocks as those
   shards hold, using a multivariate hypergeometric draw; this matches the distribution of a global block shuffle.
5. Each shard takes a disjoint range of each source's blocks and shuffles them locally.

All randomness comes from seeded hashes, so reruns and task retries are deterministic. Only ids and sizes are shuffled
until the texts are requested, and sources of any size are ranked in parallel slices.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.llm.corpus import (
    deduplicate_by_key,
    row_key,
    text_or_empty,
    unused_name,
    words,
)
from tillbook.llm.splitting_tree import MAX_COLOURS, split_quotas
from tillbook.operators.joins import Lookup, lookup_join
from tillbook.operators.running import running_totals, running_totals_by_slice
from tillbook.session import get_shuffle_partitions
from tillbook.workspace import pin

BLOCK_DOCUMENTS = 4
MIN_SHARDS = 64
WORDS_PER_SHARD = 20_000_000

# Number of documents around a source's target cutoff that are selected by size rather than at random.
_FITTED_DOCUMENTS = 16

# A mapping of source to weight, or a sequence of weights cycled over the sources sorted by name, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mixture:
    """A mixture plan. ``draws`` has one row per sampled document and ``epoch``, with its ``shard`` and ``position``."""

    docs: DataFrame
    sized: DataFrame
    draws: DataFrame
    shards: int
    has_repeated_rows: bool

    def ledger(self) -> DataFrame:
        """Return each document's ``size``, source size and ``target``, sampled words (``taken``) and ``shards``."""
        usage_df = self.draws.groupBy("row").agg(
            F.sum("size").alias("taken"),
            sort_array(collect_list("shard")).alias("shards"),
        )
        return self.sized.join(usage_df, "row", "left").select(
            "row.doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "origin.source",
            coalesce("shards", array()).alias("shards"),
        )

    def documents(self, placed: bool = False) -> DataFrame:
        """Return the input rows, once per draw, with one partition per shard sorted by position.

        If ``placed`` is true, also set the ``shard`` and ``position`` columns.
        """
        docs = (
            deduplicate_by_key(self.docs, _document_key())
            if self.has_repeated_rows
            else self.docs
        )
        key, shard, position = (
            unused_name(docs, f"drawn_{name}") for name in ("row", "shard", "position")
        )
        draws = pin(
            self.draws.select("row", "shard", "position").toDF(key, shard, position)
        )
        sampled_df = docs.join(draws.for_join(), _document_key() == col(key)).drop(key)
        sorted_df = sampled_df.repartitionById(self.shards, shard).sortWithinPartitions(
            position
        )
        if placed:
            sorted_df = sorted_df.withColumns(
                {"shard": col(shard), "position": col(position)}
            )
        return sorted_df.drop(shard, position)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 1,
    shards: int | None = None,
    docs_per_block: int = BLOCK_DOCUMENTS,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``volume`` times the corpus word count, using each document at most ``max_epochs`` times.

    A source's shortfall is redistributed to the others by weight. Documents are never split, so a source misses its
    target by at most half a document. Shard sizes differ by at most one block; by default there are enough shards to
    keep each near ``WORDS_PER_SHARD``, and at least ``MIN_SHARDS``.

    Null is treated as a regular source, and a source missing from a weight mapping has weight 0. A null or empty
    text has size 0 and is never sampled; long texts are counted in full. Rows are deduplicated on id, text and
    source, and ids may otherwise be null or non-unique. Other columns pass through ``Mixture.documents``
    unchanged. An empty corpus gives an empty mixture.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not all(
        0 <= value < math.inf for value in [*weight_values, volume]
    ):
        raise ValueError(
            "weights are needed, and they and the volume have to be finite and not negative"
        )
    if min(max_epochs, docs_per_block, 1 if shards is None else shards) < 1:
        raise ValueError(
            "the numbers of epochs, shards and documents per block have to be at least 1"
        )
    word_count = size(words(text_or_empty())).cast("long")
    origin = struct(col("source").cast("string").alias("source"))
    word_counts_df = docs.select(
        _document_key().alias("row"), origin.alias("origin"), word_count.alias("size")
    )
    deduplicated = pin(
        word_counts_df.groupBy("row", "origin", "size").count(), repeats=F.max("count")
    )

    targets = Lookup.measured(
        _compute_source_targets(deduplicated.frame, weights, volume, max_epochs),
        ["origin"],
    )
    sizes_df = lookup_join(deduplicated.frame.drop("count"), targets)
    samples = pin(
        _sample_documents(sizes_df.filter(col("size") > 0), seed), words=F.sum("size")
    )
    shards = shards or max(
        MIN_SHARDS, math.ceil((samples.metrics["words"] or 0) / WORDS_PER_SHARD)
    )
    draws_df = _assign_shards(samples.frame, shards, docs_per_block, seed)
    return Mixture(
        docs,
        sizes_df,
        draws_df,
        shards,
        has_repeated_rows=(deduplicated.metrics["repeats"] or 0) > 1,
    )


def _document_key() -> Column:
    return row_key(col("source"))


def _compute_source_targets(
    sizes_df: DataFrame, weights: Weights, volume: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` word count and ``colour`` (its splitting tree category)."""
    sources_df = pin(
        sizes_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    ).frame
    source_name = col("origin.source")
    source_index = col("running_sources") - 1
    measures = {"sources": lit(1), "words": col("source_size")}
    indexed_df = running_totals(
        sources_df, [], [source_name.asc_nulls_last()], measures
    )
    weighted_df = pin(
        indexed_df.select(
            "origin",
            "source_size",
            _source_weight(weights, source_name, source_index).alias("weight"),
            (col("source_size") * max_epochs).alias("limit"),
            (col("total_words") * float(volume)).alias("budget"),
            # Beyond MAX_COLOURS, several sources share blocks. This does not change what is sampled from each.
            (source_index % MAX_COLOURS).cast("int").alias("colour"),
        )
    ).frame

    # Water-filling: sources reach their limit in this order. For each source, compute the words per unit of weight
    # assuming only the earlier ones are capped; the maximum of these candidates is the actual rate.
    weight, limit = col("weight"), col("limit")
    sort_cols = [try_divide(limit, weight), "origin"]
    totals_df = running_totals(
        weighted_df.filter(weight > 0),
        [],
        sort_cols,
        {"limit": limit, "weight": weight},
    )
    remaining_words = col("budget") - (col("running_limit") - limit)
    remaining_weight = (
        greatest(col("total_weight") - col("running_weight"), lit(0.0)) + weight
    )
    rate = totals_df.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    return weighted_df.select(
        "origin", "colour", "source_size", least(limit, weight * rate).alias("target")
    )


def _source_weight(
    weights: Weights, source_name: Column, source_index: Column
) -> Column:
    if not isinstance(weights, Mapping):
        return array(*(lit(float(weight)) for weight in weights))[
            source_index % len(weights)
        ]
    entries = (
        lit(item)
        for source in weights
        if source is not None
        for item in (source, float(weights[source]))
    )
    mapped_weight = try_element_at(
        create_map(*entries).cast("map<string, double>"), source_name
    )
    return when(source_name.isNull(), float(weights.get(None, 0))).otherwise(
        zeroifnull(mapped_weight)
    )


def _rank_randomly(
    df: DataFrame, group_col: str, epoch: Column, seed: int
) -> DataFrame:
    """Add a 1-based rank (``place``) and ``running_words`` per group, ordered by epoch and reshuffled in each epoch."""
    random_key = xxhash64("row", epoch, lit(seed))
    slice_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 1
    slice_key = struct(
        epoch.alias("epoch"), shiftright(random_key, 64 - slice_bits).alias("part")
    )
    sliced_df = df.withColumns({"lot": random_key, "slice": slice_key})
    measures = {"rows": lit(1), "words": col("size")}
    totals_df = running_totals_by_slice(
        sliced_df, [group_col], "slice", ["lot", "row"], measures
    )
    return totals_df.select(
        *df.columns, "lot", col("running_rows").alias("place"), "running_words"
    )


def _sample_documents(sizes_df: DataFrame, seed: int) -> DataFrame:
    """Return one row per sampled document and epoch. The last epoch is sampled randomly, then best-fit to target."""
    epochs = floor(col("target") / col("source_size"))
    remainder = col("target") - epochs * col("source_size")
    candidates_df = sizes_df.select(
        "row",
        "origin",
        "colour",
        "size",
        epochs.alias("epochs"),
        remainder.alias("rest"),
    )
    ranked_df = pin(_rank_randomly(candidates_df, "origin", lit(-1), seed)).frame

    rank = col("place")
    remaining_words = col("rest") - col("running_words")
    cutoffs = Lookup.measured(
        ranked_df.groupBy("origin").agg(count_if(remaining_words >= 0).alias("end")),
        ["origin"],
    )
    near_cutoff_df = lookup_join(ranked_df, cutoffs).filter(
        F.abs(rank - col("end")) <= _FITTED_DOCUMENTS / 2
    )
    fitted_ranks = _best_fit(
        collect_list(struct("size", "place")), F.max(remaining_words + col("size"))
    )
    best_fit_df = near_cutoff_df.groupBy("origin").agg(
        F.min(rank).alias("fitted_from"), fitted_ranks.alias("fitted")
    )
    copies = col("epochs") + (
        (rank < col("fitted_from")) | array_contains("fitted", rank)
    ).cast("int")
    sampled_df = lookup_join(
        ranked_df, Lookup.measured(best_fit_df, ["origin"])
    ).filter(copies > 0)
    return sampled_df.select(
        "row",
        "colour",
        "size",
        explode(sequence(lit(0), copies.cast("int") - 1)).alias("epoch"),
    )


def _best_fit(documents: Column, target_words: Column) -> Column:
    """Greedily select the documents that fit the target, largest first, and return their ranks.

    The smallest skipped document is also selected if that brings the total closer to the target.
    """

    def make_state(gap: Column, ranks: Column, skipped: Column) -> Column:
        return struct(
            gap.alias("gap"), ranks.alias("places"), skipped.alias("passed_over")
        )

    def add_if_fits(acc: Column, document: Column) -> Column:
        with_document = make_state(
            acc.gap - document.size,
            array_append(acc.places, document.place),
            acc.passed_over,
        )
        return when(document.size <= acc.gap, with_document).otherwise(
            make_state(acc.gap, acc.places, document)
        )

    def add_skipped_if_closer(acc: Column) -> Column:
        with_skipped = array_append(acc.places, acc.passed_over.place)
        return when(acc.passed_over.size < 2 * acc.gap, with_skipped).otherwise(
            acc.places
        )

    initial = make_state(
        target_words,
        array().cast("array<long>"),
        lit(None).cast("struct<size: long, place: long>"),
    )
    return aggregate(
        sort_array(documents, asc=False), initial, add_if_fits, add_skipped_if_closer
    )


def _assign_shards(
    samples_df: DataFrame, shards: int, docs_per_block: int, seed: int
) -> DataFrame:
    ranked_df = _rank_randomly(samples_df, "colour", col("epoch"), seed)
    blocks_df = ranked_df.withColumn(
        "block", call_function("div", col("place") - 1, lit(docs_per_block))
    )
    quotas_df = samples_df.groupBy("colour").agg(
        ceil(count("*") / docs_per_block).alias("blocks")
    )
    block_ids = sequence("first", col("first") + col("blocks") - 1)
    shard_map_df = split_quotas(quotas_df, shards, seed).select(
        "shard", "colour", explode(block_ids).alias("block")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("lot", "shard"), "row", "epoch"
    )
    position = (row_number().over(shard_window) - 1).cast("long")
    assigned_df = blocks_df.join(shard_map_df.hint("shuffle_hash"), ["colour", "block"])
    return assigned_df.select(
        "row", "row.doc_id", "size", "epoch", "shard", position.alias("position")
    )
