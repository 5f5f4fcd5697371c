from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from tests.llm import brute_force
from tests.llm.builders import make_dataframe, make_documents, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows
from wardlake.llm.mixing import pareto_rank, plan_mix, replicate_rows


def make_source_documents(source, count, first_id):
    rng = random.Random(first_id)
    return make_documents(
        ("w " * round(rng.lognormvariate(3, 1)) for _ in range(count)),
        first_id,
        source=source,
    )


def test_mix_meets_redistributed_targets_and_is_deterministic(spark):
    counts = {"Z": 60, "a": 1500, "é": 300, "\uffff": 90, "😀": 300, "": 200, None: 200}
    docs = [
        doc
        for i, (source, count) in enumerate(counts.items())
        for doc in make_source_documents(source, count, 10_000 * i)
    ]
    docs += [
        *make_documents([None, " "], -9, source="blank"),
        {"text": "no id", "source": "a"},
        *docs[100:104] * 200,
    ]
    input_df = with_conflicting_columns(
        make_dataframe(spark, docs), "size", "rank", "_source", "row"
    )
    plan_rows = collect_rows(plan_mix(input_df))
    targets = brute_force.mix_targets(docs)
    sampled_sizes = Counter()
    for row in plan_rows:
        assert (
            row["target"] == pytest.approx(targets[row["source"]])
            and row["rank"] == row["_source"] == "mine"
        )
        assert (
            0 <= row["copies"] - row["target"] // max(row["source_size"], 1) <= 1
            and row["copies"] <= 2
        )
        sampled_sizes[row["source"]] += row["size"] * row["copies"]
    assert len(plan_rows) == len(docs) and sampled_sizes == pytest.approx(
        targets, rel=0.01
    )
    assert_same_rows(plan_mix(input_df.repartition(5)), plan_rows)


@pytest.mark.parametrize("size_power", [0.0, 1.0])
def test_sample_takes_lowest_ranks_and_size_equals_sum_of_inclusion_probabilities(
    spark, size_power
):
    docs = make_source_documents("a", 700, 0) + make_source_documents("b", 5, 1000)
    sizes = {
        doc["doc_id"]: len(doc["text"].split()) for doc in docs[:700] if doc["text"]
    }
    target = 0.45 * sum(len(doc["text"].split()) for doc in docs)
    low = 0.0
    high = 1.0
    for _ in range(60):
        scale = (low + high) / 2
        probabilities = {
            doc_id: min(1, scale * size**size_power) for doc_id, size in sizes.items()
        }
        low, high = (
            (scale, high)
            if sum(probabilities[doc_id] * sizes[doc_id] for doc_id in sizes) < target
            else (low, scale)
        )

    plan_df = plan_mix(
        make_dataframe(spark, docs),
        {"a": 1},
        total_share=0.45,
        size_power=size_power,
        draws=1,
    )
    uniform = pareto_rank(xxhash64(lit(0), "doc_id", "text"), lit(0), lit(0.5))
    rows = plan_df.select("doc_id", "copies", uniform).collect()
    ranks = {
        doc_id: u / (1 - u) * (1 - probabilities[doc_id]) / probabilities[doc_id]
        for doc_id, _, u in rows
        if doc_id in probabilities
    }
    expected = sorted(ranks, key=ranks.get)[: round(sum(probabilities.values()))]
    assert {doc_id for doc_id, copies, _ in rows if copies} == set(expected)


def reference_mix(sizes, uniforms, target):
    """Return the copy count for each document, using the best of 16 Pareto samples in each of three size strata."""
    copies, remaining_target, remaining_size, base_copies = (
        {},
        target,
        sum(sizes.values()),
        target // sum(sizes.values()),
    )
    for min_size, max_size in (
        (target / 4, math.inf),
        (target / 20, target / 4),
        (0, target / 20),
    ):
        if not (
            stratum := {
                doc_id: size
                for doc_id, size in sizes.items()
                if min_size < size <= max_size
            }
        ):
            continue
        rate, remaining_size = min(
            max(remaining_target / remaining_size, base_copies), 2
        ), remaining_size - sum(stratum.values())
        sample_target, low, high, samples = (
            rate % 1 * sum(stratum.values()),
            0.0,
            1.0,
            [],
        )
        for _ in range(80):
            probabilities = {
                doc_id: min(1, (low + high) / 2 * size)
                for doc_id, size in stratum.items()
            }
            below_target = (
                sum(probabilities[doc_id] * stratum[doc_id] for doc_id in stratum)
                < sample_target
            )
            low, high = (
                ((low + high) / 2, high) if below_target else (low, (low + high) / 2)
            )
        for draw in range(16):
            ranks = {
                doc_id: uniforms[doc_id][draw]
                / (1 - uniforms[doc_id][draw])
                * (1 / probabilities[doc_id] - 1)
                for doc_id in stratum
            }
            sample = sorted(stratum, key=ranks.get)[
                : math.floor(sum(probabilities.values()) + (draw + 0.5) / 16)
            ]
            error = sum(map(stratum.get, sample)) - sample_target
            uncorrectable_error = max(
                error - (rate - base_copies) * remaining_size,
                -error - (2 - rate) * remaining_size,
                0,
            )
            samples.append((uncorrectable_error, abs(error), draw, sample))
        copies |= {
            doc_id: int(rate) + (doc_id in min(samples)[-1]) for doc_id in stratum
        }
        remaining_target -= sum(copies[doc_id] * stratum[doc_id] for doc_id in stratum)
    return copies


def test_mix_matches_reference_and_meets_targets_with_skewed_document_sizes(spark):
    lengths = {
        "a": [20_000, 4500, *range(20, 1000, 45)],
        "b": [20_000, *[10] * 2000],
        "c": [20_000, 100],
    }
    targets = {"a": 15_816, "b": 46_667, "c": 20_050}
    docs = [
        {"text": "w " * length, "source": source}
        for source, source_lengths in lengths.items()
        for length in source_lengths
    ]
    docs = [doc | {"doc_id": doc_id} for doc_id, doc in enumerate(docs)]
    plan_df = plan_mix(
        make_dataframe(spark, docs),
        targets,
        sum(targets.values()) / sum(map(sum, lengths.values())),
    )
    uniform_columns = (
        pareto_rank(xxhash64(lit(0), "doc_id", "text"), lit(draw), lit(0.5))
        for draw in range(16)
    )
    rows = (
        plan_df.withColumn("uniforms", array(*uniform_columns)).drop("text").collect()
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        sizes, uniforms, copies = (
            {row.doc_id: row[name] for row in source_rows}
            for name in ("size", "uniforms", "copies")
        )
        assert copies == reference_mix(sizes, uniforms, target)
        assert sum(sizes[doc_id] * copies[doc_id] for doc_id in sizes) == pytest.approx(
            target, rel=0.01
        )


def test_oversized_mix_is_capped_at_max_copies(spark):
    plan_df = plan_mix(
        make_dataframe(
            spark, make_source_documents("a", 3, 0) + make_source_documents("b", 2, 10)
        ),
        total_share=9,
    )
    assert Counter(
        row.doc_id for row in replicate_rows(plan_df).collect()
    ) == dict.fromkeys([0, 1, 2, 10, 11], 2)


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        plan_mix(make_dataframe(spark, []), [1, -1])
