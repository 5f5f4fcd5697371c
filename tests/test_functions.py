from __future__ import annotations

import json as standard_json
import random
import unicodedata
import uuid
from datetime import date

import pytest
from pyspark.sql.functions import array, lit, struct, transform

from tests.brute_force.common import clean_name, clean_text, parse_json, scalars
from tests.brute_force.gazette import TreeBuilder
from tests.builders import at, utc
from tests.support import evaluate, collect_rows, x
from wardlake import clock
from wardlake.functions import (
    dates,
    humanize,
    ids,
    json,
    markup,
    names,
    paths,
    reparse,
    text,
)


def random_texts(alphabet: str, count: int = 500, length_limit: int = 12) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))
        for _ in range(count)
    ]


def test_clean_text_matches_per_character_reference(spark):
    alphabet = (
        "ab \t\n\r\x00\x1c\x85\xa0\xad\u1680\u2003\u200b\u200c\u200d–\u2028\u202f\u3000"
    )
    texts = random_texts(alphabet) + [f"a{chr(code)}b" for code in range(0x3100)]
    assert evaluate(spark, text.clean_text(x()), texts) == [
        clean_text(value) for value in texts
    ]


def test_clean_text_can_keep_punctuation(spark):
    assert evaluate(
        spark, text.clean_text(x(), keep_punctuation=True), ["a\u200e – “b”", None]
    ) == ["a – “b”", None]


def test_only_marks_with_a_combining_class_are_stripped(spark):
    texts = random_texts("aÇºﬁ\u0301\u034f\u05b0\u0941\u094d\ufe0f\U0001d165🌡")
    expected = [
        "".join(
            c
            for c in unicodedata.normalize("NFKD", value)
            if not unicodedata.combining(c)
        )
        for value in texts
    ]
    assert evaluate(spark, text.strip_accents(x()), [*texts, None]) == [*expected, None]


def test_invalid_utf8_decoding_matches_python_ignore_mode(spark):
    payloads = [
        value.encode("latin-1")
        for value in random_texts(
            "a\x01\x02\x03\xc3\xa9\xef\xbf\xbd\xe2\x82\xff\xed\xf0", 3000
        )
    ]
    expected = [payload.decode(errors="ignore") for payload in payloads]
    assert (
        evaluate(spark, text.decode_utf8_ignore_errors(x()), payloads, "binary")
        == expected
    )


def test_sanitize_name_is_idempotent_and_matches_reference():
    for raw in random_texts("aZ9 _-$çº²ﬁ\u00a0한", 3000):
        name = names.sanitize_name(raw)
        assert name == clean_name(raw)
        assert name is None or names.sanitize_name(name) == name
    assert names.sanitize_name("Preço Médio (R$)") == "Preco_Medio__R"


def test_columns_are_renamed_by_position(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ["a b", "A-b", "???", "a b"])
    assert names.sanitize_column_names(df).first().asDict() == {
        "a_b": 1,
        "a_b_1": 2,
        "a_b_2": 4,
    }
    assert names.sanitize_column_names(df, lower=False).columns == [
        "a_b",
        "A_b_1",
        "a_b_2",
    ]
    with pytest.raises(ValueError, match="blank or clash"):
        names.sanitize_column_names(df, strict=True)


def test_uuid5_matches_standard_library(spark):
    keys = random_texts("aç|😀 ")
    expected = [str(uuid.uuid5(uuid.NAMESPACE_DNS, key)) for key in keys]
    assert evaluate(spark, ids.uuid5(x()), [*keys, None]) == [*expected, None]


def test_case_number_prefix_is_zero_padded_without_truncation(spark):
    inputs = ["40/100420/2019", "ver 1234/5/20201", "040/1/2019", "1/2/203", None]
    assert evaluate(spark, ids.extract_case_number(x()), inputs) == [
        "040/100420/2019",
        "1234/5/2020",
        "040/1/2019",
        None,
        None,
    ]


def test_json_round_trip_preserves_number_literals(spark):
    rng = random.Random(2)
    leaves = [
        "1.50",
        "-0",
        "1e5",
        "-2.0E-3",
        "7",
        "9" * 50,
        "true",
        "null",
        '"1.50"',
        '"{}"',
        r'"\"1.0\\"',
        '"é😀"',
    ]

    def generate_value(depth: int) -> str:
        if depth > 2 or rng.random() < 0.6:
            return rng.choice(leaves)
        return (
            generate_object(depth + 1)
            if rng.random() < 0.5
            else f"[ {generate_value(depth + 1)} ,{generate_value(depth + 1)}]"
        )

    def generate_object(depth: int = 0) -> str:
        return (
            "{"
            + ", ".join(
                f'"k{key}.5": {generate_value(depth)}'
                for key in range(rng.randrange(5))
            )
            + "}"
        )

    documents = [generate_object() for _ in range(300)]
    expected = [scalars(parse_json(document)) for document in documents]
    result_df = json.with_scalar_map(
        spark.createDataFrame([(document,) for document in documents], "x string"),
        "y",
        x(),
    )
    assert [row["y"] for row in collect_rows(result_df)] == expected
    for parsed in (
        json.parse(x(), keep_digits=True),
        reparse.parse_variant(x(), json.NUMBER_SENTINEL),
    ):
        assert evaluate(spark, json.get_scalar_map(parsed), documents) == expected
        assert list(
            map(parse_json, evaluate(spark, json.dumps(parsed), documents))
        ) == list(map(parse_json, documents))


def test_reparse_decomposes_only_values_containing_oversized_strings(
    spark, monkeypatch
):
    monkeypatch.setattr(reparse, "LONGEST_STRING", 5)
    monkeypatch.setattr(reparse, "LONGEST_NAME", 5)
    documents = [
        '"a long string"',
        '{"a": 1, "a": [null, "the first", {"b": "the second", "c": [1.50]}, "short", "the third"], "d": 1.2345678}',
        '[[], {"a long name": {}}, [["deep inside"]], true]',
    ]
    actual = evaluate(
        spark, json.dumps(reparse.parse_variant(x(), json.NUMBER_SENTINEL)), documents
    )
    assert list(map(parse_json, actual)) == list(map(parse_json, documents))
    steps = reparse.VariantBuildPlan('[{"a": [1]}, ["overlong"]]', None).steps
    assert [step["kind"] for step in steps] == ["string", "list", "list"]


def test_reparse_accepts_only_valid_json(spark):
    malformed = [
        None,
        "",
        "[",
        "[1,]",
        "[1] 2",
        "[NaN]",
        '["a\n"]',
        "[1 2]",
        "[" * 100_000,
    ]
    assert evaluate(spark, reparse.parse_variant(x()).isNull(), malformed) == [
        True
    ] * len(malformed)
    assert evaluate(spark, reparse.parse_array_elements(x()), [*malformed, "{}"]) == [
        None
    ] * (len(malformed) + 1)
    assert evaluate(
        spark, reparse.parse_array_elements(x()), [' [1.50 , {"a": [",]"]}]\n']
    ) == [["1.50", '{"a": [",]"]}']]


def test_split_json_array_handles_deeply_nested_elements(spark):
    nested = '{"a":' * 40 + "1.50" + "}" * 40
    arrays = [
        ' [ {"a": "],[\\"{", "b": [1.50, {}]} ,\n"x,y",null, -1E3,[ ]] ',
        f"[1, {nested}, 2]",
        "[]",
    ]
    elements = json.split_json_array(x(), json.array_length(json.parse(x())))
    *array_results, object_result, malformed_result = evaluate(
        spark, elements, [*arrays, '{"a": [1]}', "[1, 2"]
    )
    assert [list(map(parse_json, result)) for result in array_results] == list(
        map(parse_json, arrays)
    )
    assert object_result is None and malformed_result is None


def test_json_parse_requires_exactly_one_complete_value(spark):
    malformed = [
        "",
        " ",
        "[1] x",
        "[1],[2]",
        "[1]]",
        '{"a": 1}}',
        '{"a": 01.5}',
        "{1.5: 2}",
        "[1.]",
        "{'a': 1}",
        "[1,]",
    ]
    for document in malformed:
        with pytest.raises(ValueError):
            standard_json.loads(document)
    assert evaluate(
        spark, json.parse(x(), keep_digits=True).isNull(), [*malformed, None]
    ) == [True] * (len(malformed) + 1)


def test_json_parse_handles_large_documents(spark):
    document = standard_json.dumps(
        {"texts": ['a"1.0'] * 50_000, "long": "\\" * 200_000, "last": 0.5}
    )
    assert evaluate(
        spark, json.text(json.parse(x(), keep_digits=True), "$.last"), [document]
    ) == ["0.5"]


@pytest.mark.parametrize("given", ["D-0", "D-15", "M-0", "M-2", "Y-1", "2020-02-29"])
def test_relative_dates_resolve_identically_in_spark_and_python(spark, given):
    today = date(2024, 1, 15)
    assert evaluate(spark, dates.relative_date(x(), lit(today)), [given]) == [
        clock.resolve_date(given, today)
    ]


def test_parameters_resolve_to_calendar_dates():
    assert clock.resolve_days(["M-2", "Y-1", "01/01/2023"], date(2024, 1, 15)) == [
        date(2023, 1, 1),
        date(2023, 11, 1),
    ]
    assert clock.add_months(date(2024, 2, 29), -12) == date(2023, 2, 28)
    assert clock.parse_partial_date(" 2024/03") == date(2024, 3, 1)
    assert [
        clock.reporting_month(date(2024, 3, 7), grace_days) for grace_days in (6, 7)
    ] == [date(2024, 3, 1), date(2024, 2, 1)]
    date_ranges = clock.split_date_range(date(2024, 1, 1), date(2024, 1, 12), 5)
    assert [(start.day, end.day) for start, end in date_ranges] == [
        (1, 5),
        (6, 10),
        (11, 12),
    ]


def test_age_increments_on_birthday(spark):
    birth_dates = [
        date(2024, 3, 1),
        date(2024, 2, 29),
        date(2024, 2, 28),
        date(2026, 1, 1),
        None,
    ]
    assert evaluate(
        spark, dates.age_years(x(), lit(date(2025, 2, 28))), birth_dates, "date"
    ) == [0, 0, 1, -1, None]


def test_local_time_is_unaffected_by_session_timezone_dst_overlap(spark):
    instants = [
        utc("2026-04-04 16:00"),
        utc("2026-04-04 17:00"),
        utc("2018-01-01 01:00"),
    ]
    expected = [at("2026-04-04 13:00"), at("2026-04-04 14:00"), at("2017-12-31 23:00")]
    assert evaluate(spark, dates.to_local_time(x()), instants, "timestamp") == expected


def test_months_are_parsed_from_file_stems(spark):
    stems = [
        "CNES022024",
        "A202412",
        "A1122024",
        "A002024",
        "A210001",
        "A12345",
        "A202402x",
    ]
    expected = [
        date(2024, 2, 1),
        date(2024, 12, 1),
        date(2024, 12, 1),
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, dates.parse_month_from_stem(x()), stems) == expected


def test_weekday_name_is_localized(spark):
    assert evaluate(
        spark, dates.weekday_name(x(), "pt"), [date(2026, 2, 14), None], "date"
    ) == ["sábado", None]


def test_sizes_and_durations_are_human_readable(spark):
    sizes = [10, 1000, 1280, 500_000, 0, None]
    assert evaluate(spark, humanize.size_label(x()), sizes, "long") == [
        "10 B",
        "1.0 KiB",
        "1.2 KiB",
        "488.3 KiB",
        "0 B",
        None,
    ]
    assert evaluate(spark, humanize.size_label(x(), 0), [5_000_000, 512], "long") == [
        "5 MiB",
        "512 B",
    ]
    durations = [0, 1_000_000, 116_923_010, None]
    assert evaluate(spark, humanize.format_duration(x()), durations, "long") == [
        "0ms",
        "16min 40s",
        "1d 8h 28min 43s 10ms",
        None,
    ]
    assert evaluate(spark, humanize.format_duration(x(), "h"), durations, "long") == [
        "0h",
        "0h",
        "1d 8h",
        None,
    ]


def test_uris_are_split_into_components(spark):
    components = array(
        paths.bucket(x()), paths.folder(x()), paths.stem(x()), paths.extension(x())
    )
    assert evaluate(spark, components, ["gs://b/a.b/c/x.tar.gz", "b/x"]) == [
        ["b", "a.b/c", "x.tar", "gz"],
        ["b", "", "x", ""],
    ]


def test_unclosed_td_and_li_tags_are_closed_by_next_sibling(spark):
    page = "<ul><li>a<ul><li>b<li>c</ul><li>d</ul><table><tr><td>1<td>2<tr><td>3</table></b>"
    assert evaluate(
        spark, markup.parse_html_elements(x(), ("li", "td"))["text"], [page]
    ) == [["abc", *"bcd123"]]


def test_malformed_html_parsing_matches_standard_library(spark):
    fragments = [
        *(
            "<p>",
            "</p>",
            "<P Align=center>",
            "<p title='a>b' x = \"&lt;\" y>",
            "</P >",
            "<div>",
            "</div>",
            "<p/>",
        ),
        *(
            "<br>",
            "<br/>",
            "<b\n>",
            "</b>",
            "<!-- <p>a -->",
            "<!DOCTYPE html>",
            "<script>a = '</p><p>'</script>",
        ),
        *(
            "texto",
            " ",
            "a < b",
            "1>2",
            "&amp;",
            "&ordm;",
            "&#233;",
            "&#x00000000e9;",
            "& ",
            "<3",
        ),
    ]
    rng = random.Random(8)
    pages = ["".join(rng.choices(fragments, k=25)) for _ in range(500)]
    elements = transform(
        markup.parse_html_elements(x(), ("p", "b")),
        lambda elem: struct(elem["attributes"], elem["text"]),
    )
    assert evaluate(
        spark,
        elements.cast("array<struct<attributes: map<string,string>, text: string>>"),
        pages,
    ) == [
        [
            {
                "attributes": {name: node[name] for name in node.attributes},
                "text": node.text,
            }
            for node in TreeBuilder(page).root.below()
            if node.tag in ("p", "b")
        ]
        for page in pages
    ]


def test_pathological_html_does_not_fail_or_hang(spark):
    # Synthetic worst-case inputs for the parser.
    suffixes = [
        "<a " * 200_000,
        "<!--" * 200_000,
        '<a b="' * 200_000,
        "<script>" * 200_000,
        "<i>" * 200_000,
    ]
    pages = [f"<p>&#{'9' * 9000};&#{'0' * 9000}65;{suffix}" for suffix in suffixes]
    assert evaluate(spark, markup.parse_html_elements(x(), ("p",))["text"], pages) == [
        ["\ufffdA"]
    ] * len(pages)


def test_title_case_capitalizes_letter_sequences_except_particles(spark):
    inputs = ["CONTROLADORIA-GERAL DO  MUNICÍPIO", "d'ÁGUA 3x DADOS de", ""]
    expected = ["Controladoria-Geral do  Município", "D'Água 3X Dados de", ""]
    assert evaluate(spark, text.title_case(x()), inputs) == expected


def test_short_datetime_omits_time_at_midnight(spark):
    timestamps = [at("2025-12-22 00:00"), at("2026-05-01 00:00:01"), None]
    assert evaluate(
        spark, dates.format_short_datetime(x()), timestamps, "timestamp_ntz"
    ) == ["22/dec", "01/maio 00:00", None]
