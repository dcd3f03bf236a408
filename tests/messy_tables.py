"""Generate random low-cardinality source tables so that nulls, duplicates, ties and boundary cases often coincide.

All data is synthetic, and the malformed JSON is intentional.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import date, datetime, time, timedelta
from random import Random

from musterbook.columns import METRICS
from musterbook.settings import DEFAULT_RUN

FACILITY_CODES = [
    "A",
    "a",
    "A ",
    "B",
    "OLD",
    "OLDER",
    "Ñ-1",
    'Q"\\}',
    "",
    "Ｚ",
    "😀",
    "UNLISTED",
]
CONTRACT_TYPES = ["PERMANENT", "PERMANENT", "N/A", "None", "", "ESTÁGIO", None]
STATUSES = ["APPROVED", "APPROVED", "FINALIZED", "CONFIRMED", "approved", "PENDING"]
METRIC_VALUES = [1.0, 1.0, 1, "1", " 1 ", "+2.5", -3] * 5 + [
    "1e2",
    "",
    "n/a",
    None,
    True,
    [1],
]
ONE_MICROSECOND = timedelta(microseconds=1)

# Dates near the period boundaries, the nine-week block boundaries and a daylight saving time transition.
ANCHOR_DAYS = [
    date(2026, 1, 1),
    date(2026, 1, 26),
    date(2026, 3, 8),
    date(2026, 3, 24),
    date(2026, 3, 30),
]


class RandomDataGenerator(Random):
    def maybe(self, value: object) -> object:
        return None if self.random() < 0.08 else value

    def pick(self, *values: object) -> object:
        return self.maybe(self.choice(values))

    def day(self) -> date:
        return self.choice(ANCHOR_DAYS) + timedelta(days=self.randint(-4, 4))

    def moment(self, day: date) -> datetime:
        offset = timedelta(
            hours=self.choice([0, 0, 2.5, 8, 12, 19, 23])
        ) + ONE_MICROSECOND * self.choice([0, 0, 0, 1, -1])
        return datetime.combine(day, time.min) + offset

    def deleted_at(self) -> datetime | None:
        return self.choice(
            [None] * 7
            + [
                DEFAULT_RUN.time,
                DEFAULT_RUN.time + ONE_MICROSECOND,
                self.moment(self.day()),
            ]
        )

    def dates(self) -> dict:
        from_date = self.day()
        to_date = from_date + timedelta(
            days=self.choice([-1, 0, 0, 1, 3, 8, 70, 30_000])
        )
        return {"from_date": self.maybe(from_date), "to_date": self.maybe(to_date)}

    def some(self, item_factory: Callable[[], object], max_size: int) -> list | None:
        return self.maybe(
            [self.maybe(item_factory()) for _ in range(self.randint(0, max_size))]
        )

    def with_repeats(
        self, row_factory: Callable[[RandomDataGenerator], dict], n_rows: int
    ) -> list[dict]:
        base_rows = [row_factory(self) for _ in range(n_rows)]
        return self.sample(
            base_rows + self.choices(base_rows, k=n_rows // 8), n_rows + n_rows // 8
        )


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    dice = RandomDataGenerator(seed)
    file_names = [
        "data.json",
        "data_2026-02-30.json",
        "data_2026-03-31.json.tmp",
        "data_2026-04-01.json",
    ]
    file_names += [f"data_2026-03-{day}.json" for day in (24, 25, 28, 30, 31)]
    facility_aliases = {
        "OLD": "A",
        "OLDER": "OLD",
        "a": "A",
        "B": "B",
        "Ñ-1": "GONE",
        "X": "Y",
        "Y": "X",
        "Z": "X",
    }
    return {
        "timecard": dice.with_repeats(_random_timecard, 900),
        "employee_schedule": dice.with_repeats(_random_assignment, 16),
        "staff_requirement": dice.with_repeats(_random_request, 40),
        "roster": dice.with_repeats(_random_booking, 200),
        "shift_schedule": dice.with_repeats(_random_schedule, 12),
        "dashboard_facility": dice.with_repeats(_random_listing, 50),
        "snapshot_file": [
            {
                "dashboard_id": dashboard_id,
                "file_name": file_name,
                "content": _random_snapshot_content(dice),
            }
            for dashboard_id in range(-1, 25)
            for file_name in dice.sample(file_names, dice.randint(0, 6))
        ],
        "facility_alias": [
            {"old_code": old, "new_code": new} for old, new in facility_aliases.items()
        ],
        "planned_leave": dice.with_repeats(_random_leave, 40),
        "work_time_limit": [
            {
                "contract_type": contract_type,
                "max_days_per_week": dice.randint(2, 7),
                "max_consecutive_days": dice.randint(2, 9),
            }
            for contract_type in ("PERMANENT", "None", "ESTÁGIO", "UNUSED")
        ],
    }


def _random_timecard(dice: RandomDataGenerator) -> dict:
    day = dice.day()
    employee_id = dice.randint(-2, 14)
    facility_codes = [FACILITY_CODES[employee_id % 5]] * 20 + FACILITY_CODES

    def random_punch() -> dict:
        return {
            "facility_id": dice.pick(*facility_codes),
            "punched_at": dice.maybe(
                dice.moment(day + timedelta(days=dice.choice([0, 0, 0, 1, 2])))
            ),
            "direction": dice.pick("IN", "IN", "OUT", "OUT", "in"),
        }

    return {
        "timecard_id": dice.randint(1, 500),
        "employee_id": dice.maybe(employee_id),
        "applied_for": dice.maybe(dice.moment(day)),
        "is_deleted": dice.pick(*[False] * 8, True),
        "absence": dice.pick(*[{"id": None}] * 6, {"id": dice.randint(1, 3)}),
        "assignment": dice.maybe({"id": dice.maybe(dice.randint(0, 10))}),
        "expected_work_day": dice.maybe({"facility_id": dice.pick(*facility_codes)}),
        "punches": dice.some(random_punch, 5),
        "loaded_at": dice.moment(
            day + timedelta(days=dice.choice([-2, 0, 0, 1, 1, 2, 8, 20]))
        ),
    }


def _random_assignment(dice: RandomDataGenerator) -> dict:
    return {
        "id": dice.randint(0, 9),
        "type": dice.choice(CONTRACT_TYPES),
        "provider_id": dice.choice([None, 1, 2, 3]),
        "is_deleted": dice.pick(False, False, False, None, True),
        "deleted_at": dice.deleted_at(),
    }


def _random_request(dice: RandomDataGenerator) -> dict:
    def random_detail() -> dict:
        return dice.dates() | {
            "id": dice.maybe(dice.randint(-1, 30)),
            "relationship_type": dice.choice(CONTRACT_TYPES),
            "schedule_id": dice.maybe(dice.randint(0, 6)),
            "request_quantity": dice.pick(-2, 0, 1, 1, 2, 5, 20_000_000),
            "status": dice.pick(*STATUSES),
        }

    return {
        "requirement_id": dice.randint(1, 30),
        "facility": dice.pick(*FACILITY_CODES[:9]),
        "staff_requirement_details": dice.some(random_detail, 6),
    }


def _random_booking(dice: RandomDataGenerator) -> dict:
    detail_id = dice.randint(-1, 32)
    return dice.dates() | {
        "roster_id": dice.randint(1, 40),
        "person_id": dice.maybe(dice.randint(4, 30)),
        "staff_requirement_detail_id": dice.pick(
            *[str(detail_id)] * 12, f"0{detail_id}", f"{detail_id}.0", "REQ"
        ),
        "deleted_at": dice.deleted_at(),
        "created_at": dice.maybe(dice.moment(dice.day())),
    }


def _random_leave(dice: RandomDataGenerator) -> dict:
    return dice.dates() | {
        "leave_id": dice.randint(1, 30),
        "person_id": dice.maybe(dice.randint(4, 30)),
        "status": dice.pick("GRANTED", "GRANTED", "granted", "REQUESTED"),
    }


def _random_schedule(dice: RandomDataGenerator) -> dict:
    shifts = dice.some(
        lambda: {
            "cycle_day": dice.pick(-1, 0, 1, 1, 2, 3),
            "workable": dice.pick(True, True, False),
        },
        8,
    )
    return {
        "id": dice.randint(0, 5),
        "start_date": dice.maybe(dice.day()),
        "is_deleted": dice.pick(False, False, None, None, True),
        "schedule": dice.maybe(
            {"cycle_days": dice.pick(1, 2, 3, 3, 7, 0, -3), "schedule_shifts": shifts}
        ),
    }


def _random_listing(dice: RandomDataGenerator) -> dict:
    return {
        "dashboard_id": dice.randint(-2, 23),
        "facility_id": dice.choice([*FACILITY_CODES[:-1], "NOWHERE"]),
    }


def _random_snapshot_content(dice: RandomDataGenerator) -> str:
    def random_date() -> object:
        valid_date = (
            date(2026, 3, 24) + timedelta(days=dice.randint(0, 8))
        ).isoformat()
        return dice.pick(
            *[valid_date] * 20,
            "2026-02-30",
            "2026-3-1",
            f"{valid_date} ",
            "2025-12-30",
            20260301,
        )

    def random_row() -> object:
        fields = {
            "fecha": random_date(),
            "facility_id": dice.pick(*FACILITY_CODES[:8:3]),
            "tipo_contratacion": dice.choice(CONTRACT_TYPES),
        }
        fields |= {name: dice.choice(METRIC_VALUES) for name in METRICS}
        sampled_fields = {
            name: value for name, value in fields.items() if dice.random() < 0.85
        }
        return dice.choice(
            [sampled_fields] * 30
            + [sampled_fields | {"extra": {"fecha": "x"}}, 7, "text", [sampled_fields]]
        )

    rows = dice.some(random_row, 8)
    document = dice.choice(
        [{"rows": rows, "data_end": random_date()}] * 6 + [rows, {"rows": rows}]
    )
    text = json.dumps(
        document, ensure_ascii=dice.random() < 0.5, indent=dice.choice([None, 1])
    )
    return dice.choice(
        [text] * 25
        + [f"\n {text}\n", text[:-1], f"{text} x", text.replace('"', "'"), ""]
    )
