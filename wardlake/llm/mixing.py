"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each document is first replicated as many whole times as its source's target allows. The remaining words come from a
fixed-size sample with unequal probabilities: a document's rank is its random odds divided by its inclusion odds, and
the lowest ranks are selected. Sampling uses only ids and sizes, so it does not shuffle any text.

A fixed-size sample cannot compensate for a document that is large relative to its target. Such documents are sampled
first, in separate strata, and each later stratum's quota is based on the remaining target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    sqrt,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from wardlake.llm.batches import columns_except, text_or_empty, with_computed_columns
from wardlake.llm.words import Words
from wardlake.operators.joins import SizedDataFrame, checkpoint_with_size
from wardlake.operators.ranking import with_position
from wardlake.operators.rows import union_all
from wardlake.session import materialize, materialize_parquet

PLAN_COLUMNS = ("size", "source_size", "target", "copies")
# Ranks are counted in up to this many buckets per source, so only the bucket containing the cutoff needs sorting.
NUM_RANK_BUCKETS = 4096
# Fractions of the source's target that a document must exceed to fall in the first and second stratum, respectively.
STRATUM_THRESHOLDS = (1 / 4, 1 / 20)


def _with_sampling_keys(docs: DataFrame, seed: int) -> DataFrame:
    """Add the word count ``size``, the non-null join key ``_source`` and the seeded sampling key ``_lot``."""
    sized = with_computed_columns(
        docs, text_or_empty(), lambda texts: [Words.of(texts).counts], "size bigint"
    )
    source_key = coalesce(concat(lit("+"), col("source").cast("string")), lit("-"))
    return sized.withColumns(
        {"_source": source_key, "_lot": xxhash64(lit(seed), "doc_id", "text")}
    )


def _disambiguate_sampling_keys(
    df: DataFrame, duplicate_keys: SizedDataFrame
) -> DataFrame:
    """Make duplicate sampling keys unique by rehashing them with a row number. Only the affected rows are shuffled."""
    duplicates = df.join(duplicate_keys.join_side, ["_source", "_lot"], "left_semi")
    ordered = duplicates.withColumn("_order", xxhash64(to_json(struct("*"))))
    numbered = with_position(ordered, ["_source", "_lot"], ["_order"])
    rekeyed = numbered.withColumn("_lot", xxhash64("_lot", "position")).select(
        df.columns
    )
    return df.join(
        duplicate_keys.join_side, ["_source", "_lot"], "left_anti"
    ).unionByName(rekeyed)


def _with_weights(
    sources: DataFrame, weights: Sequence[float] | Mapping[str | None, float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = lit(["-" if source is None else f"+{source}" for source in weights])
        weight_map = map_from_arrays(
            keys, lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", coalesce(try_element_at(weight_map, col("_source")), lit(0.0))
        )
    round_robin_weight = lit([float(weight) for weight in weights])[
        (col("position") - 1) % len(weights)
    ]
    return (
        with_position(sources, [], ["_source"])
        .withColumn("weight", round_robin_weight)
        .drop("position")
    )


def _allocate_source_targets(
    sources: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Allocate word targets by weight, redistributing the excess until no target exceeds its source's capacity."""
    sources = materialize(
        sources.withColumn("most", col("source_size") * float(max_copies))
    )
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("most") <= col("weight") * words_per_weight
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("most")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = least("most", col("weight") * words_per_weight)
            return sources.select("_source", "source_size", target.alias("target"))
        words_per_weight = (total_share * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _stratum() -> Column:
    return sum(
        (col("size") <= col("target") * threshold).cast("int")
        for threshold in STRATUM_THRESHOLDS
    )


def _allocate_stratum_quotas(
    remaining_targets: DataFrame, sampling_keys: DataFrame, max_copies: int
) -> DataFrame:
    """Split a stratum's share of each source's remaining target into ``whole`` copies and ``missing`` words to sample.

    ``left`` is the total size of this and all later strata. ``over`` and ``under`` are the surplus and shortfall, in
    words, that later strata can absorb. No document gets fewer copies than its source's target guarantees.
    """
    min_copies = zeroifnull(floor(try_divide("target", "source_size")))
    rate = least(greatest(try_divide("owed", "left"), min_copies), lit(max_copies))
    stratum_sizes = sampling_keys.groupBy("_source").agg(F.sum("size").alias("supply"))
    later_strata_size = col("left") - col("supply")
    quota_columns = {"missing": rate % 1 * col("supply")}
    quota_columns |= {
        "over": (rate - min_copies) * later_strata_size,
        "under": (max_copies - rate) * later_strata_size,
    }
    return (
        remaining_targets.join(stratum_sizes, "_source", "left")
        .fillna(0, "supply")
        .withColumns({"whole": floor(rate)} | quota_columns)
    )


def _with_sampling_params(
    sampling_keys: DataFrame, quotas: DataFrame, size_power: float
) -> DataFrame:
    """Add the sampling parameters ``slope`` and ``expected`` to each source's quota.

    A document's inclusion probability is ``min(1, slope * size ** size_power)``, with the slope chosen so that the
    sample's expected word count equals ``missing``. Assuming any given size is the largest with a probability below 1
    yields a lower bound on the slope, which is exact for the correct size. ``expected`` is the sum of the probabilities.
    """
    size_counts = sampling_keys.groupBy("_source", "size").agg(count("*").alias("docs"))
    size_window = Window.partitionBy("_source").orderBy("size")
    source_window = size_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size_weight = col("docs") * F.pow("size", lit(size_power))
    guaranteed_words = col("supply") - F.sum(col("docs") * col("size")).over(
        size_window
    )
    guaranteed_docs = F.sum("docs").over(source_window) - F.sum("docs").over(
        size_window
    )
    slope = (col("missing") - guaranteed_words) / F.sum(size_weight * col("size")).over(
        size_window
    )
    sampling_params = (
        size_counts.where(col("size") > 0)
        .join(quotas.where(col("missing") > 0), "_source")
        .withColumns(
            {
                "slope": slope,
                "expected": slope * F.sum(size_weight).over(size_window)
                + guaranteed_docs,
            }
        )
        .groupBy("_source")
        .agg(F.max(struct("slope", "expected")).alias("best"))
        .select("_source", "best.*")
    )
    return quotas.join(sampling_params, "_source", "left")


def pareto_rank(sampling_key: Column, draw: Column, probability: Column) -> Column:
    """Return random odds over inclusion odds, mapped monotonically by ``q / (1 + q)`` to 0 (always) through 1 (never)."""
    uniform = (shiftrightunsigned(xxhash64(sampling_key, draw), 12) + 0.5) / 2**52
    numerator = uniform * (1 - probability)
    return numerator / (numerator + probability * (1 - uniform))


def _inclusion_probability(slope: Column, size_power: float) -> Column:
    return least(lit(1.0), slope * F.pow("size", lit(size_power)))


def _find_cutoff_step(steps: DataFrame, order_by: str) -> DataFrame:
    """Return the step at which each draw reaches its sample size, using running totals of ``docs`` and ``words``."""
    window = Window.partitionBy("_source", "draw").orderBy(order_by)
    preceding_totals = {
        name: F.sum(name).over(window) - col(name) for name in ("docs", "words")
    }
    return steps.withColumns(
        {
            "wanted": col("wanted") - preceding_totals["docs"],
            "missing": col("missing") - preceding_totals["words"],
        }
    ).where(col("wanted").between(1, col("docs")))


def _compute_cutoffs(
    sampling_keys: DataFrame, sampling_params: DataFrame, size_power: float, draws: int
) -> DataFrame:
    """Return each source's best ``draw``, with its cutoff ``rank`` and ``sampled`` word count.

    The draws round the expected document count up or down in proportion to its fractional part. The best draw minimizes
    the error that later strata cannot absorb, with ties broken by distance from the ``missing`` word count.
    """
    sample_size = floor(col("expected") + (col("draw") + 0.5) / draws)
    draw_params = sampling_params.withColumn(
        "draw", explode(lit(list(range(draws))))
    ).withColumn("wanted", sample_size)
    totals = count("*").alias("docs"), F.sum("size").alias("words")
    ranked = (
        sampling_keys.where(col("size") > 0)
        .join(
            sampling_params.select("_source", "missing", "slope", "expected").dropna(),
            "_source",
        )
        .withColumn("draw", explode(lit(list(range(draws)))))
        .withColumn("wanted", sample_size)
        .withColumn(
            "rank",
            pareto_rank(
                col("_lot"),
                col("draw"),
                _inclusion_probability(col("slope"), size_power),
            ),
        )
        .withColumn(
            "slice",
            floor(col("rank") * least(lit(NUM_RANK_BUCKETS), ceil(sqrt("wanted")))),
        )
    )
    bucket_totals = ranked.groupBy("_source", "draw", "wanted", "missing", "slice").agg(
        *totals
    )
    cutoff_buckets = checkpoint_with_size(
        _find_cutoff_step(bucket_totals, "slice").drop("docs", "words")
    ).join_side
    rank_totals = (
        ranked.drop("wanted", "missing")
        .join(cutoff_buckets, ["_source", "draw", "slice"])
        .groupBy("_source", "draw", "wanted", "missing", "rank")
        .agg(*totals)
    )
    nonempty_samples = _find_cutoff_step(rank_totals, "rank").withColumn(
        "excess", col("words") - col("missing")
    )
    empty_samples = draw_params.where(col("wanted") == 0).withColumns(
        {"rank": lit(-1.0), "excess": -col("missing")}
    )
    samples = union_all(
        df.select("_source", "draw", "rank", "excess")
        for df in (nonempty_samples, empty_samples)
    )
    sampled_words = F.round(col("missing") + col("excess"))
    excess = sampled_words - col("missing")
    residual_error = greatest(excess - col("over"), -excess - col("under"), lit(0.0))
    outcome = struct(
        residual_error, F.abs(excess), "draw", "rank", sampled_words.alias("sampled")
    )
    best_draws = (
        samples.join(sampling_params, "_source")
        .groupBy("_source")
        .agg(F.min(outcome).alias("best"))
    )
    return best_draws.select("_source", "best.draw", "best.rank", "best.sampled")


def _build_sampling_plans(
    sampling_keys: DataFrame,
    targets: SizedDataFrame,
    max_copies: int,
    size_power: float,
    draws: int,
) -> DataFrame:
    """Return the number of whole copies and the sample's draw, slope and cutoff rank for each source and stratum."""
    sampling_keys = sampling_keys.join(targets.join_side, "_source").select(
        *sampling_keys.columns, _stratum().alias("stratum")
    )
    remaining_targets = targets.rows.withColumns(
        {"owed": col("target"), "left": col("source_size")}
    )
    plans = []
    for stratum in sorted(sampling_keys.agg(collect_set("stratum")).first()[0] or [0]):
        stratum_keys = sampling_keys.where(col("stratum") == stratum)
        params = checkpoint_with_size(
            _with_sampling_params(
                stratum_keys,
                _allocate_stratum_quotas(remaining_targets, stratum_keys, max_copies),
                size_power,
            )
        )
        plan = materialize(
            params.rows.join(
                _compute_cutoffs(stratum_keys, params.join_side, size_power, draws),
                "_source",
                "left",
            )
        )
        plans.append(
            plan.select(
                "_source",
                lit(stratum).alias("stratum"),
                "whole",
                "slope",
                "draw",
                "rank",
            )
        )
        selected_words = col("whole") * col("supply") + zeroifnull("sampled")
        remaining_targets = plan.withColumns(
            {"owed": col("owed") - selected_words, "left": col("left") - col("supply")}
        )[remaining_targets.columns]
    return union_all(plans)


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] | Mapping[str | None, float] = (5, 2, 1),
    total_share: float = 1.5,
    max_copies: int = 2,
    size_power: float = 1.0,
    draws: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size`` in words, the ``source_size`` and ``target`` of its ``source``, and its number of ``copies``.

    The mix has ``total_share`` times the corpus's word count. ``weights`` is either a mapping from source to weight
    (unlisted sources get 0) or a sequence assigned round-robin to the sources in code point order, nulls last. Each
    target is capped at ``max_copies`` times the source's size; the excess is redistributed to the others by weight.

    A document's probability of an extra copy scales with ``size ** size_power``; 0 gives uniform probabilities. A fixed
    number of documents still varies in word count, so the sample is drawn ``draws`` times and the one closest to the
    target is used. Very long documents are sampled first, and the others compensate as far as ``max_copies`` allows.

    Random numbers are hashes of ``seed``, ``doc_id`` and ``text``, so results are deterministic under any partitioning.
    Rows with the same id and text are numbered and sampled individually. A null source is treated as a separate source.
    A null or blank text has size 0 and gets only the whole copies. All rows and other columns are preserved; existing
    ``PLAN_COLUMNS`` are overwritten. Documents tied at the cutoff rank are all included. Empty input returns no rows.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, total_share, size_power, max_copies, draws - 1) < 0
    ):
        raise ValueError(
            "A mix needs weights and at least one draw, and no setting may be negative"
        )
    packed = docs.select(
        "doc_id",
        "text",
        "source",
        struct(*columns_except(docs, PLAN_COLUMNS)).alias("row"),
    )
    keyed_docs = _with_sampling_keys(packed, seed)
    sampling_keys = materialize_parquet(keyed_docs.select("_source", "size", "_lot"))
    duplicate_keys = checkpoint_with_size(
        sampling_keys.groupBy("_source", "_lot").count().where(col("count") > 1)
    )
    if duplicate_keys.size_bytes:
        keyed_docs = _disambiguate_sampling_keys(keyed_docs, duplicate_keys)
        sampling_keys = materialize_parquet(
            _disambiguate_sampling_keys(sampling_keys, duplicate_keys)
        )
    sources = sampling_keys.groupBy("_source").agg(F.sum("size").alias("source_size"))
    targets = checkpoint_with_size(
        _allocate_source_targets(
            _with_weights(sources, weights), total_share, max_copies
        )
    )
    plans = checkpoint_with_size(
        _build_sampling_plans(sampling_keys, targets, max_copies, size_power, draws)
    )

    doc_rank = pareto_rank(
        col("_lot"), col("draw"), _inclusion_probability(col("slope"), size_power)
    )
    copies = col("whole") + when(
        (col("size") > 0) & (doc_rank <= col("rank")), 1
    ).otherwise(0)
    planned = keyed_docs.join(targets.join_side, "_source").withColumn(
        "stratum", _stratum()
    )
    planned = planned.join(plans.join_side, ["_source", "stratum"])
    return planned.select(
        "row.*", "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def replicate_rows(planned: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, dropping rows with zero copies."""
    row_copies = array_repeat(struct("*"), col("copies"))
    return planned.select(inline(row_copies))
