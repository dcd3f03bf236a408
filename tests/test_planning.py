"""Test slot offers against sequential greedy matching in Python, and roster proposals against their constraints."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import count
from random import Random

import pytest

from musterbook.operators.matching import greedy_offers, post_key
from musterbook.operators.rota import RosterRules
from musterbook.plans.planning.jobs import open_slot_matching, roster_proposal
from musterbook.settings import DEFAULT_RUN
from tests import builders
from tests.builders import (
    make_assignment,
    make_booking,
    make_timecard,
    make_detail,
    make_df,
    listing,
    march_date,
    make_schedule,
    write_tables,
)
from tests.compare import connect_duckdb, query_reference_rows, collect_sorted_rows


@pytest.fixture(params=["messy_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def match_sequentially(candidates: list[tuple]) -> Counter:
    """Greedily match `(day, person, facility, contract, experience, slots)` candidates in priority order."""
    offers = Counter()
    assigned = set()
    filled_slots = Counter()
    ranked_candidates = sorted(
        candidates, key=lambda c: (-c[4], c[1], c[2], c[3] is not None, c[3])
    )
    for day, person, facility, contract, experience, slots in ranked_candidates:
        if (day, person) not in assigned and filled_slots[
            day, facility, contract
        ] < slots:
            assigned.add((day, person))
            filled_slots[day, facility, contract] += 1
            offers[day, person, facility, contract, experience] += 1
    return offers


def test_offers_match_sequential_reference(spark, data_dir):
    experience = defaultdict(lambda: defaultdict(set))
    bookings = defaultdict(list)
    for row in query_reference_rows("attributable_cards", data_dir):
        experience[row["facility_id"], row["tipo_contratacion"]][
            row["employee_id"]
        ].add(row["fecha"])
    active_roster = (
        connect_duckdb(data_dir)
        .table("roster")
        .filter(f"deleted_at IS NULL OR deleted_at > '{DEFAULT_RUN.time}'")
    )
    for person, start, end in (
        active_roster.filter("from_date <= to_date")
        .select("person_id, from_date, to_date")
        .fetchall()
    ):
        bookings[person].append((start, end))
    candidates = [
        (day, person, facility, contract, len(days), slots)
        for day, facility, contract, _, _, slots in (
            row.values() for row in query_reference_rows("forward_coverage", data_dir)
        )
        for person, days in experience[facility, contract].items()
        if not any(start <= day <= end for start, end in bookings[person])
    ]
    offers = Counter(collect_sorted_rows(open_slot_matching(spark, data_dir)))
    assert offers and offers == match_sequentially(candidates)


def test_offers_match_sequential_reference_under_high_contention(spark):
    rng = Random(0)
    slots = {
        (facility, contract): rng.randint(1, 9)
        for facility in "ABCD"
        for contract in (None, "", "X")
    }
    people = [rng.randint(-200_000, 200_000) for _ in range(70)]
    candidates = [
        (march_date(day), person, *key, rng.randint(1, 3), slots[key])
        for day in (32, 33)
        for person in people
        for key in rng.sample(list(slots), 5)
    ]
    candidates_df = make_df(
        spark,
        "fecha person_id facility_id tipo_contratacion experience slots",
        candidates,
    )
    offers_df = greedy_offers(
        candidates_df.select("fecha", "person_id", post_key(), "experience", "slots")
    )
    assert Counter(collect_sorted_rows(offers_df)) == match_sequentially(candidates)


def test_proposal_accounts_for_every_slot_and_satisfies_roster_rules(spark, data_dir):
    rules = RosterRules()
    proposal = roster_proposal(spark, data_dir).collect()
    filled_rows = [row for row in proposal if row.status != "unfilled"]
    assert filled_rows and all(
        (row.person_id is None) == (row.status == "unfilled") for row in proposal
    )

    slot_totals = Counter()
    for row in proposal:
        slot_totals[row[:3]] += row.slots
    requested = {
        tuple(row.values())[:3]: row["requested"]
        for row in query_reference_rows("forward_coverage", data_dir)
    }
    assert slot_totals == {key: slots for key, slots in requested.items() if slots > 0}

    shifts = {(row.person_id, row.fecha) for row in filled_rows}
    assert len(shifts) == len(filled_rows)
    assert len({(row.person_id, *row[1:3]) for row in filled_rows}) == len(
        {row.person_id for row in filled_rows}
    )
    absences = [
        row
        for row in query_reference_rows("flat_cards", data_dir)
        if row["absence_id"] and not row["is_deleted"]
    ]
    assert not shifts & {(row["employee_id"], row["fecha"]) for row in absences}

    workdays = shifts | {
        (row["employee_id"], row["fecha"])
        for row in query_reference_rows("present_cards", data_dir)
    }
    for row in filled_rows:
        days_in_window = sum(
            (row.person_id, row.fecha - timedelta(days=offset)) in workdays
            for offset in range(7)
        )
        assert days_in_window <= rules.days_in_seven_by_type.get(
            row.tipo_contratacion, rules.days_in_seven
        )


def test_proposal_respects_work_time_limits_per_contract_type(spark, data_dir):
    filled_rows = (
        roster_proposal(spark, data_dir).filter("status != 'unfilled'").collect()
    )
    limits = {
        contract: days
        for contract, *days in connect_duckdb(data_dir)
        .sql("FROM work_time_limit")
        .fetchall()
    }
    workdays = {(row.person_id, row.fecha) for row in filled_rows}
    workdays |= {
        (row["employee_id"], row["fecha"])
        for row in query_reference_rows("present_cards", data_dir)
    }

    def has_worked(shift, days_back: int) -> bool:
        return (shift.person_id, shift.fecha - timedelta(days=days_back)) in workdays

    assert filled_rows
    for shift in filled_rows:
        max_days_per_week, max_consecutive_days = limits.get(
            shift.tipo_contratacion, (5, 6)
        )
        assert (
            sum(has_worked(shift, offset) for offset in range(shift.fecha.isoweekday()))
            <= max_days_per_week
        )
        assert (
            next(offset for offset in count() if not has_worked(shift, offset))
            <= max_consecutive_days
        )


def write_single_post_tables(
    tmp_path, people: int, daily_slots: int, extra_cards=(), **tables
) -> str:
    return write_tables(
        tmp_path,
        staff_requirement=[
            builders.make_request(make_detail(first=32, last=99, quantity=daily_slots))
        ],
        shift_schedule=[make_schedule()],
        employee_schedule=[make_assignment(1), make_assignment(2, contract="SEASONAL")],
        timecard=[
            *(make_timecard(person, day=20, assignment=1) for person in range(people)),
            *extra_cards,
        ],
        dashboard_facility=[listing()],
        **tables,
    )


def test_sufficient_staff_fills_all_slots_evenly_with_eligible_workers(spark, tmp_path):
    other_contract_card = make_timecard(90, day=20, assignment=2)
    other_facility_card = make_timecard(91, day=20, assignment=1, facility="B")
    inactive_worker_card = make_timecard(92, day=1, assignment=1)
    ineligible_cards = [other_contract_card, other_facility_card, inactive_worker_card]
    input_dir = write_single_post_tables(
        tmp_path,
        people=9,
        daily_slots=5,
        extra_cards=ineligible_cards,
        roster=[make_booking(8, first=32, last=32)],
    )
    proposal_df = roster_proposal(spark, input_dir)
    shift_counts = dict(proposal_df.groupBy("person_id").count().collect())
    assert shift_counts.keys() == set(range(9))
    assert sum(shift_counts.values()) == 28 * 5
    assert max(shift_counts.values()) - min(shift_counts.values()) <= 1
    assert collect_sorted_rows(
        proposal_df.filter("status = 'kept'"), "person_id", "fecha"
    ) == [(8, march_date(32))]


def test_large_post_is_filled_evenly_across_crews(spark, tmp_path):
    proposal_df = roster_proposal(
        spark,
        write_single_post_tables(tmp_path, people=300, daily_slots=151),
        rules=RosterRules(crew_size=40),
    )
    assert collect_sorted_rows(proposal_df.groupBy("status", "fecha").count()) == [
        ("new", march_date(day), 151) for day in range(32, 60)
    ]
    shift_counts = [
        shift_count
        for _, shift_count in proposal_df.groupBy("person_id").count().collect()
    ]
    assert len(shift_counts) == 300 and max(shift_counts) - min(shift_counts) <= 2


@pytest.mark.parametrize("crew_size", [7, 500, 1000])
def test_open_slots_are_filled_by_available_workers_from_other_crews(
    spark, tmp_path, crew_size
):
    absences = [make_timecard(person, day=40, absence=1) for person in range(150)]
    leave_records = [builders.make_leave(person, 40, 40) for person in range(150, 300)]
    input_dir = write_single_post_tables(
        tmp_path,
        people=600,
        daily_slots=300,
        extra_cards=absences,
        planned_leave=leave_records,
    )
    proposal_df = roster_proposal(
        spark, input_dir, rules=RosterRules(crew_size=crew_size)
    )
    assert collect_sorted_rows(proposal_df.groupBy("status").count()) == [
        ("new", 28 * 300)
    ]
    assert collect_sorted_rows(
        proposal_df.filter("fecha = '2026-04-09'"), "person_id"
    ) == [(person,) for person in range(300, 600)]


def test_proposal_supports_90_day_horizon(spark, tmp_path):
    requests = [builders.make_request(make_detail(first=32, last=200, quantity=2))]
    input_dir = write_single_post_tables(tmp_path, people=3, daily_slots=0)
    builders.write_rows(
        tmp_path / "tables/staff_requirement.parquet", "staff_requirement", requests
    )
    assert collect_sorted_rows(
        roster_proposal(spark, input_dir, days=90).groupBy("person_id").count()
    ) == [(0, 60), (1, 60), (2, 60)]


def test_recent_workdays_count_toward_first_week_limits(spark, tmp_path):
    monday_tuesday_cards = [make_timecard(0, day=day, assignment=1) for day in (30, 31)]
    limits = [builders.limit(per_week=4, in_a_row=3)]
    input_dir = write_single_post_tables(
        tmp_path,
        people=1,
        daily_slots=1,
        extra_cards=monday_tuesday_cards,
        work_time_limit=limits,
    )
    shifts_df = roster_proposal(spark, input_dir, days=12).filter("status = 'new'")
    assert collect_sorted_rows(shifts_df, "fecha") == [
        (march_date(day),) for day in (32, 34, 37, 38, 39, 41)
    ]


def test_unfilled_slots_are_distributed_evenly_across_days(spark, tmp_path):
    limits = [builders.limit(per_week=6)]
    proposal_df = roster_proposal(
        spark,
        write_single_post_tables(
            tmp_path, people=14, daily_slots=20, work_time_limit=limits
        ),
    )
    assert (
        collect_sorted_rows(proposal_df.filter("status = 'unfilled'"), "slots")
        == [(8,)] * 28
    )
