"""Tests that invalid rows are quarantined with their first failure reason and that validation loses no rows."""

from __future__ import annotations

from musterbook.plans.quality.jobs import requirement_validate, roster_validate
from tests.builders import (
    at,
    make_booking,
    make_detail,
    make_request,
    make_schedule,
    write_tables,
)
from tests.compare import collect_sorted_rows


def test_every_approved_detail_is_stored_as_valid_or_quarantined(spark, tmp_path):
    requests = [
        make_request(
            make_detail(1),
            make_detail(1, status="DRAFT"),
            make_detail(None),
            make_detail(2, first=9),
            make_detail(3, quantity=-1),
        ),
        make_request(make_detail(4, schedule=404), make_detail(5)),
        make_request(make_detail(5, quantity=None), facility=None),
    ]
    data_dir = write_tables(
        tmp_path,
        staff_requirement=requests,
        shift_schedule=[make_schedule(is_deleted=True)],
    )
    assert collect_sorted_rows(
        requirement_validate(spark, data_dir, output_dir=f"{tmp_path}/out"),
        "detail_id",
        "reason",
    ) == [
        (None, "no_id"),
        (2, "bad_range"),
        (3, "bad_quantity"),
        (4, "unknown_schedule"),
        (5, "no_facility"),
        (5, "repeated_id"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/details"), "detail_id"
    ) == [(1,)]


def test_invalid_non_deleted_bookings_are_quarantined(spark, tmp_path):
    bookings = [
        make_booking(1),
        make_booking(2, "404", deleted_at=at(1, 0)),
        make_booking(None),
        make_booking(3, first=9),
        make_booking(4, "012"),
        make_booking(5, "13"),
        make_booking(6, first=3, last=9),
    ]
    requests = [
        make_request(
            make_detail(12), make_detail(12), make_detail(13, status="REJECTED")
        )
    ]
    data_dir = write_tables(tmp_path, roster=bookings, staff_requirement=requests)
    roster_validate(spark, data_dir, output_dir=str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "person_id", "reason"
    ) == [
        (None, "no_person"),
        (3, "bad_range"),
        (4, "unknown_detail"),
        (5, "not_approved"),
        (6, "no_overlap"),
    ]
