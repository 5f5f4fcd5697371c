from __future__ import annotations

import bisect
import itertools
import json
from collections import defaultdict
from datetime import date, datetime, timedelta

from tests.brute_force.common import trim
from tests.support import assert_same_rows, read_daily_document, read_rows, collect_rows
from wardlake.plans.clinical.areas import people_reach_approx
from wardlake.plans.clinical.episodes import episodes_json_envelope
from wardlake.plans.clinical.incidents import (
    NO_EPISODES_MESSAGE,
    daily_incident_report,
    incident_report,
)
from wardlake.plans.clinical.lateness import arrival_delay_quantiles


def test_previous_day_report_lists_totals_then_groups_codes_and_patients(
    spark, awkward_dir, run, lake
):
    daily_incident_report(spark, awkward_dir, run)
    assert [path.name for path in (lake / "reports/incidents").glob("day=*")] == [
        "day=2026-02-09"
    ]
    lines = list(
        filter(
            None,
            read_daily_document(lake / "reports/incidents", "2026-02-09").splitlines(),
        )
    )
    assert (
        lines[1]
        == "Atendimentos: 10. Pessoas: 2. Não identificados: 6. CIDs distintos: 5."
    )
    assert lines[-6:-4] == [
        "## Y85–Y89: Sequelas de causas externas de morbidade e de mortalidade",
        "### Y891 Sequela ÁGUDA [] (4)",
    ]
    assert [line.split(";")[0] for line in lines[-4:]] == [
        "- Ana",
        "- Zeca",
        "- Zeca",
        "- CPF 123",
    ]


def test_report_shows_notice_for_requested_day_without_episodes(
    spark, awkward_dir, run, lake
):
    assert incident_report(spark, awkward_dir, run, days=["2026-01-01"]).count() == 0
    assert NO_EPISODES_MESSAGE in read_daily_document(
        lake / "reports/incidents", "2026-01-01"
    )


def test_json_envelopes_preserve_all_fields(spark, data_dir):
    def to_json_value(value):
        if isinstance(value, dict):
            return [
                (name, to_json_value(field_value))
                for name, field_value in value.items()
            ]
        if isinstance(value, datetime):
            return value.isoformat(timespec="microseconds")
        return value.isoformat() if isinstance(value, date) else value

    def build_expected_row(episode):
        metadata = {
            name: str(episode.pop(name)) for name in ("episode_id", "data_particao")
        }
        extracted_fields = {
            "cpf": (episode["paciente"] or {}).get("cpf"),
            "code": (episode["cid"] or {}).get("id"),
        }
        payload = {"json": to_json_value(episode), "member_names": list(episode)}
        return (
            metadata
            | extracted_fields
            | payload
            | {"entrada_datahora": episode["entrada_datahora"]}
        )

    rows = collect_rows(episodes_json_envelope(spark, data_dir))
    parsed_rows = [
        row | {"json": json.loads(row["json"], object_pairs_hook=list)} for row in rows
    ]
    assert_same_rows(
        parsed_rows, map(build_expected_row, read_rows(data_dir, "episodes"))
    )


def test_estimated_reach_is_close_to_exact_distinct_count(spark, data_dir):
    area_by_unit = {
        unit["id_cnes"]: unit["area_programatica"]
        for unit in read_rows(data_dir, "health_units")
    }
    cpfs_by_group = defaultdict(list)
    for row in read_rows(data_dir, "visit_records"):
        group_keys = itertools.product(
            (area_by_unit.get(row["id_cnes"]) or "?", "ALL"),
            (f"{row['created_at']:%Y-%m}", "ALL"),
        )
        for group_key in group_keys if trim(row["cpf"]) else ():
            cpfs_by_group[group_key].append(row["cpf"])
    estimates = {
        (row.area, row.period): row
        for row in people_reach_approx(spark, data_dir).collect()
    }
    assert estimates.keys() == cpfs_by_group.keys()
    for group_key, cpfs in cpfs_by_group.items():
        assert estimates[group_key].records == len(cpfs)
        assert abs(estimates[group_key].people - len(set(cpfs))) <= max(
            2, 0.05 * len(set(cpfs))
        )


def test_reach_is_refreshed_from_stored_sketches(spark, awkward_dir, run):
    full_refresh_rows = collect_rows(people_reach_approx(spark, awkward_dir, run))
    assert_same_rows(
        people_reach_approx(spark, awkward_dir, run, since="D-1"), full_refresh_rows
    )


def test_sketches_merge_over_arbitrary_date_range(spark, sample_dir):
    start_date = date(2026, 1, 30)
    end_date = date(2026, 2, 2)
    visits = [
        row
        for row in read_rows(sample_dir, "visit_records")
        if start_date <= row["created_at"].date() <= end_date
    ]
    cpfs = [row["cpf"] for row in visits if trim(row["cpf"])]
    total = (
        people_reach_approx(spark, sample_dir, first=start_date, last=end_date)
        .orderBy("records")
        .tail(1)[0]
    )
    assert (total.area, total.period, total.records) == ("ALL", "ALL", len(cpfs))
    assert abs(total.people - len(set(cpfs))) <= max(2, 0.05 * len(set(cpfs)))


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    delays_by_unit = defaultdict(list)
    for row in read_rows(data_dir, "visit_records"):
        for unit in (row["id_cnes"] or "?", "ALL"):
            delays_by_unit[unit].append(
                (row["received_at"] - row["created_at"]) // timedelta(seconds=1)
            )
    quantiles_by_unit = {
        row.id_cnes: row for row in arrival_delay_quantiles(spark, data_dir).collect()
    }
    assert quantiles_by_unit.keys() == delays_by_unit.keys()
    for unit, row in quantiles_by_unit.items():
        sorted_delays = sorted(delays_by_unit[unit])
        assert (row.records, row.max_seconds) == (len(sorted_delays), sorted_delays[-1])
        for percentile in (50, 95, 99):
            value = row[f"p{percentile}_seconds"]
            target_rank = percentile / 100 * len(sorted_delays)
            tolerance = 0.002 * len(sorted_delays) + 1
            min_rank = bisect.bisect_left(sorted_delays, value) + 1
            max_rank = bisect.bisect_right(sorted_delays, value)
            assert (
                min_rank <= max_rank
                and min_rank <= target_rank + tolerance
                and max_rank >= target_rank - tolerance
            )
