"""Tests for snapshot parsing. All data is synthetic, and the malformed JSON is intentional."""

from __future__ import annotations

import json
from random import Random

from pyspark.sql.functions import count

from musterbook.columns import PRESENT_WITHOUT_SHIFT
from musterbook.plans.history import jobs
from musterbook.sources import snapshot_json
from tests.builders import (
    make_report_row,
    make_df,
    march_date,
    snapshot,
    make_wrapped_json,
    write_tables,
)
from tests.compare import collect_sorted_rows

SHAPE_CASES = {
    '{"rows":[]}': "wrapped",
    ' \n{"data_end":7,"rows":[1,null]}\n': "wrapped",
    '{"rows":[{"fecha":"x","fecha":"2026-03-01"}]}': "wrapped",
    "\t[ ] ": "bare",
    "[[],3]": "bare",
    '[{"fecha":"2026-03-01","x":1,"x":2},7]': "bare",
    '[{"fecha":"2026-03-01"}],null]} junk': "unreadable",
    '[]],"items":[[]': "unreadable",
    '{"rows":[]},null],"more":[1': "unreadable",
    "": "unreadable",
    "null": "unreadable",
    '"[]"': "unreadable",
    "<html></html>": "unreadable",
    '{"rows":null}': "unreadable",
    '{"rows":"[]"}': "unreadable",
    '{"rows":{"fecha":"2026-03-01"}}': "unreadable",
    '{"rows":[{"fecha":"2026-03-01"}': "unreadable",
    '{"rows":[]} junk': "unreadable",
    '{"rows":[]}{"rows":[]}': "unreadable",
    "[],[]": "unreadable",
    "[]]": "unreadable",
    "[{},]": "unreadable",
    "{'rows':[]}": "unreadable",
    '[{"a":NaN}]': "unreadable",
}

METRIC_PARSING_CASES = {
    "8": 8,
    "8.0": 8,
    "0.8e1": 8,
    "1E20": 1e20,
    "1e-7": 1e-7,
    '1E20,"twice":1,"twice":2': 1e20,
    '"8"': 8,
    '"\\u0038"': 8,
    '" -2.5 "': -2.5,
    '"+3"': 3,
    '"1e2"': 0,
    '"1.0E20"': 0,
    '"1E3","twice":1,"twice":2': 0,
    '"8\\n"': 0,
    '"8d"': 0,
    '"Infinity"': 0,
    '""': 0,
    "null": 0,
    "true": 0,
    '["E"]': 0,
}


def make_snapshot_files_df(spark, contents):
    return make_df(
        spark,
        "dashboard_id file_name content",
        [(n, "data.json", text) for n, text in enumerate(contents)],
    )


def test_file_is_readable_only_if_valid_json_with_row_array(spark):
    shapes = collect_sorted_rows(
        snapshot_json.summarize_files(make_snapshot_files_df(spark, SHAPE_CASES)),
        "dashboard_id",
        "shape",
    )
    assert dict(zip(SHAPE_CASES, (shape for _, shape in shapes))) == SHAPE_CASES


def test_fuzzed_file_readability_matches_python_json_parser(spark):
    rng = Random(0)
    rows = [
        {
            "fecha": "2026-03-01",
            "facility_id": "Ñ",
            PRESENT_WITHOUT_SHIFT: 1.5,
            "x": [{}],
        },
        {"fecha": "2026-03-02"},
    ]
    valid_texts = [
        json.dumps(rows),
        make_wrapped_json(*rows, data_end=2),
        json.dumps({"data_end": "2026-03-02", "rows": rows}),
    ]
    fuzz_tokens = ["", "", "null", *'{}[]",:\\\t 0e-']

    def mutate(text):
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text))
            text = (
                text[:position]
                + rng.choice(fuzz_tokens)
                + text[position + rng.randint(0, 2) :]
            )
        return text

    def count_elements(text):
        try:
            document = json.loads(text)
        except ValueError:
            return None
        elements = document.get("rows") if isinstance(document, dict) else document
        return len(elements) if isinstance(elements, list) else None

    fuzzed_texts = [mutate(rng.choice(valid_texts)) for _ in range(60_000)]
    readable_df = snapshot_json.parse_file_elements(
        make_snapshot_files_df(spark, fuzzed_texts)
    ).filter("shape != 'unreadable'")
    counts = dict(readable_df.groupBy("dashboard_id").agg(count("row_index")).collect())
    assert [
        text
        for n, text in enumerate(fuzzed_texts)
        if counts.get(n) != count_elements(text)
    ] == []


def test_metrics_parse_consistently_across_number_formats(spark):
    contents = [
        f'[{{"fecha":"2026-03-01","{PRESENT_WITHOUT_SHIFT}":{text}}}]'
        for text in METRIC_PARSING_CASES
    ]
    values = collect_sorted_rows(
        snapshot_json.read_rows(make_snapshot_files_df(spark, contents)),
        "dashboard_id",
        PRESENT_WITHOUT_SHIFT,
    )
    assert (
        dict(zip(METRIC_PARSING_CASES, (value for _, value in values)))
        == METRIC_PARSING_CASES
    )


def test_non_object_element_does_not_affect_other_rows(spark):
    rows = [
        make_report_row(2, '~"\\', "~", value="2.5"),
        make_report_row(3, "x" * 9 + '\\"' * 50_000, 7),
        make_report_row(4, {"a": ["~b"]}),
    ]
    files_df = make_snapshot_files_df(
        spark,
        [
            make_wrapped_json(*rows, data_end=4),
            make_wrapped_json(*rows, json.dumps(make_report_row(5)), data_end=4),
        ],
    )
    baseline_rows, mixed_rows = (
        collect_sorted_rows(
            snapshot_json.read_rows(files_df.filter(f"dashboard_id = {n}"))
        )
        for n in range(2)
    )
    assert len(baseline_rows) == 3 and [row[1:] for row in mixed_rows] == [
        row[1:] for row in baseline_rows
    ]


def test_invalid_rows_and_files_are_quarantined_and_valid_rows_keep_their_index(
    spark, tmp_path
):
    rows = [7, {"fecha": "2026-02-30"}, make_report_row(2)]
    input_dir = write_tables(
        tmp_path,
        snapshot_file=[snapshot(1, 3, json.dumps(rows)), snapshot(2, None, "[")],
    )
    valid_df = jobs.snapshot_rows(spark, input_dir, str(tmp_path / "out"))

    assert collect_sorted_rows(valid_df, "row_index", "file_day", "fecha") == [
        (2, march_date(3), march_date(2))
    ]
    assert (tmp_path / "out/rows/fecha=2026-03-02").is_dir()
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")),
        "dashboard_id",
        "row_index",
        "reason",
    ) == [
        (1, 0, "bad_date"),
        (1, 1, "bad_date"),
        (2, None, "unreadable_file"),
    ]


def test_date_missing_from_newer_file_is_kept_by_replace_and_dropped_by_truncate(
    spark, tmp_path
):
    older_json = make_wrapped_json(
        make_report_row(1),
        make_report_row(2),
        make_report_row(2, facility="B"),
        make_report_row(3),
        data_end=3,
    )
    newer_json = make_wrapped_json(make_report_row(2), make_report_row(4), data_end=4)
    input_dir = write_tables(
        tmp_path,
        snapshot_file=[
            snapshot(1, 4, older_json),
            snapshot(1, 5, newer_json),
            snapshot(1, 6, "[]"),
        ],
    )

    def collect_row_and_file_days(merged_df):
        return [
            (fecha.day, file_day.day)
            for fecha, file_day in collect_sorted_rows(merged_df, "fecha", "file_day")
        ]

    assert collect_row_and_file_days(jobs.merge_replace_dates(spark, input_dir)) == [
        (1, 4),
        (2, 5),
        (3, 4),
        (4, 5),
    ]
    assert collect_row_and_file_days(jobs.merge_truncate_append(spark, input_dir)) == [
        (1, 4),
        (2, 5),
        (4, 5),
    ]
