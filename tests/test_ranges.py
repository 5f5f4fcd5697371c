"""Test the range join against a brute-force scan of all ranges."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql.functions import col

from tests.support import assert_same_rows, read_daily_document, read_rows, collect_rows
from wardlake.operators.ranges import join_first_range
from wardlake.operators.rows import create_small_df
from wardlake.plans.clinical.code_groups import (
    CODE_GROUPS,
    CODE_GROUP_SCHEMA,
    code_group_totals,
    with_code_group,
)
from wardlake.plans.clinical.incidents import daily_incident_report
from wardlake.run import Run


def test_overlapping_ranges_return_first_match_without_nested_loop_join(
    spark, executed_plans
):
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(1, 2)) - 1 for _ in range(4000)]
    ranges = [
        (abs(length) // 3, (low := rng.randrange(-50_000, 50_000)), low + length)
        for length in lengths
    ]
    values = [rng.randrange(-60_000, 60_000) for _ in range(500)] + [None] + [7] * 700
    values += [
        bound + offset
        for _, *bounds in ranges[:200]
        for bound in bounds
        for offset in (-1, 0, 1)
    ]
    ranges_df = create_small_df(
        spark,
        [*ranges, *ranges[:50], (0, None, 9), (0, 1, None)],
        "rank int, low int, high int",
    )
    values_df = create_small_df(spark, zip(values), "at int")
    actual = join_first_range(
        values_df, ranges_df, col("at"), col("low"), col("high"), ["rank"]
    ).collect()

    def find_first_match(value):
        return min(
            (row for row in ranges if value is not None and row[1] <= value <= row[2]),
            default=(None,) * 3,
        )

    assert Counter(map(tuple, actual)) == Counter(
        (value, *find_first_match(value)) for value in values
    )
    assert not re.search("CartesianProduct|NestedLoop", "".join(executed_plans))


def test_upper_bound_extends_only_to_its_subcodes(spark):
    groups_df = create_small_df(
        spark,
        [(2, "X85", "Y09", "wide"), (1, "Y040", "Y04", "narrow")],
        CODE_GROUP_SCHEMA,
    )
    expected = {
        "X85": "X85–Y09",
        "Y04": "X85–Y09",
        "Y049": "Y040–Y04",
        "Y09😀": "X85–Y09",
    }
    expected |= dict.fromkeys(("X8", "Y1", "y04", "", None), "?")
    result_df = with_code_group(
        create_small_df(spark, zip(expected), "code string"), groups_df
    )
    assert dict(result_df.select("code", "code_group").collect()) == expected


def test_episodes_are_aggregated_by_custom_code_groups(spark, sample_dir, tmp_path):
    rng, ranges = random.Random(2), []
    for priority in range(3000):
        letter = rng.choice("VWXY")
        start = rng.randrange(990)
        ranges.append(
            (
                priority,
                f"{letter}{start:03d}",
                f"{letter}{start + rng.randrange(10):03d}",
                "title",
            )
        )
    create_small_df(spark, ranges, CODE_GROUP_SCHEMA).write.parquet(
        f"{tmp_path}/groups"
    )
    expected = Counter()
    for code, count in Counter(
        (row["cid"] or {}).get("id") or "" for row in read_rows(sample_dir, "episodes")
    ).items():
        matching_groups = (
            f"{low}–{high}"
            for _, low, high, _ in ranges
            if low <= code and code[:4] <= high
        )
        expected[next(matching_groups, "?")] += count
    totals_df = code_group_totals(spark, sample_dir, groups=f"{tmp_path}/groups")
    assert (
        dict(totals_df.groupBy("code_group").sum("episodes").collect()) == expected
        and len(expected) > 20
    )


def test_built_in_groups_passed_as_table_match_default_report(
    spark, awkward_dir, run, lake, tmp_path
):
    groups_df = create_small_df(
        spark,
        ((priority, *group) for priority, group in enumerate(CODE_GROUPS)),
        CODE_GROUP_SCHEMA,
    )
    groups_df.write.parquet(f"{tmp_path}/groups")
    other_run = Run(spark, f"{tmp_path}/other", run.now)
    report_df = daily_incident_report(
        spark, awkward_dir, other_run, groups=f"{tmp_path}/groups"
    )
    assert_same_rows(
        report_df, collect_rows(daily_incident_report(spark, awkward_dir, run))
    )
    expected, actual = (
        read_daily_document(root / "reports/incidents", "2026-02-09")
        for root in (lake, tmp_path / "other")
    )
    assert expected == actual != ""


def test_report_uses_first_match_among_thousands_of_ranges(
    spark, awkward_dir, run, lake, tmp_path, executed_plans
):
    ranges = [(priority, "Y", f"Y9{priority}", "wide") for priority in range(2, 3000)]
    ranges += [(1, "Y89", "Y89", "narrow"), (3000, "!", "~", None)]
    create_small_df(spark, ranges, CODE_GROUP_SCHEMA).write.parquet(
        f"{tmp_path}/groups"
    )
    summary_df = daily_incident_report(
        spark, awkward_dir, run, groups=f"{tmp_path}/groups"
    )
    groups = dict(summary_df.select("code", "code_group").collect())
    assert (groups.pop("Y891"), groups.pop("?")) == ("Y89–Y89", "?")
    assert groups == {
        code: "Y–Y92" if code.startswith("Y") else "!–~" for code in groups
    }
    lines = list(
        filter(
            None,
            read_daily_document(lake / "reports/incidents", "2026-02-09").splitlines(),
        )
    )
    assert lines[lines.index("## Y89–Y89: narrow") + 1].startswith("### Y891")
    assert sum(line.startswith("- ") for line in lines) == 10
    assert not re.search("CartesianProduct|NestedLoop", "".join(executed_plans))
