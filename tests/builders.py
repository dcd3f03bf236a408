"""Builders for synthetic source rows with sensible defaults, so tests specify only the fields they care about."""

from __future__ import annotations

import json
from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from musterbook.columns import METRICS

ID = pa.int64()
TEXT = pa.string()
DAY = pa.date32()
TIME = pa.timestamp("us")
FLAG = pa.bool_()

PUNCH_STRUCT = pa.struct({"facility_id": TEXT, "punched_at": TIME, "direction": TEXT})
DETAIL_STRUCT = pa.struct(
    {
        "id": ID,
        "relationship_type": TEXT,
        "schedule_id": ID,
        "request_quantity": ID,
        "from_date": DAY,
        "to_date": DAY,
        "status": TEXT,
    }
)
SHIFT_STRUCT = pa.struct({"cycle_day": pa.int32(), "workable": FLAG})
TABLE_COLUMNS = {
    "timecard": {
        "timecard_id": ID,
        "employee_id": ID,
        "applied_for": TIME,
        "is_deleted": FLAG,
        "absence": pa.struct({"id": ID}),
        "assignment": pa.struct({"id": ID}),
        "expected_work_day": pa.struct({"facility_id": TEXT}),
        "punches": pa.list_(PUNCH_STRUCT),
        "note": TEXT,
        "loaded_at": TIME,
    },
    "employee_schedule": {
        "id": ID,
        "type": TEXT,
        "provider_id": ID,
        "is_deleted": FLAG,
        "deleted_at": TIME,
    },
    "staff_requirement": {
        "requirement_id": ID,
        "facility": TEXT,
        "staff_requirement_details": pa.list_(DETAIL_STRUCT),
        "created_at": TIME,
    },
    "roster": {
        "roster_id": ID,
        "person_id": ID,
        "staff_requirement_detail_id": TEXT,
        "from_date": DAY,
        "to_date": DAY,
        "deleted_at": TIME,
        "created_at": TIME,
    },
    "shift_schedule": {
        "id": ID,
        "start_date": DAY,
        "is_deleted": FLAG,
        "schedule": pa.struct(
            {"cycle_days": pa.int32(), "schedule_shifts": pa.list_(SHIFT_STRUCT)}
        ),
    },
    "dashboard_facility": {"dashboard_id": ID, "facility_id": TEXT},
    "snapshot_file": {"dashboard_id": ID, "file_name": TEXT, "content": TEXT},
    "facility_alias": {"old_code": TEXT, "new_code": TEXT},
    "planned_leave": {
        "leave_id": ID,
        "person_id": ID,
        "from_date": DAY,
        "to_date": DAY,
        "status": TEXT,
        "created_at": TIME,
    },
    "work_time_limit": {
        "contract_type": TEXT,
        "max_days_per_week": pa.int32(),
        "max_consecutive_days": pa.int32(),
    },
}

_id_counter = count(1000)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(TABLE_COLUMNS[table])), path)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all source tables and return their folder. Tables with no rows provided are written empty."""
    for table in TABLE_COLUMNS:
        write_rows(folder / "tables" / f"{table}.parquet", table, rows.get(table, []))
    return str(folder / "tables")


def make_df(spark: SparkSession, columns: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and space-separated column names."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=columns.split())
    )


def march_date(day: int) -> date:
    """Return the date for a day number, where 1 is 2026-03-01 and 32 is 2026-04-01."""
    return date(2026, 3, 1) + timedelta(days=day - 1)


def at(day: int, hour: float) -> datetime:
    return datetime.combine(march_date(day), time.min) + timedelta(hours=hour)


def make_timecard(
    employee=1, day=2, facility="A", assignment=None, absence=None, **overrides
) -> dict:
    return {
        "timecard_id": next(_id_counter),
        "employee_id": employee,
        "applied_for": at(day, 8),
        "absence": {"id": absence},
        "assignment": {"id": assignment},
        "expected_work_day": {"facility_id": facility},
        "loaded_at": at(day, 20),
        **overrides,
    }


def make_punch(punched_at, direction="IN", facility="A") -> dict:
    return {"facility_id": facility, "punched_at": punched_at, "direction": direction}


def make_assignment(
    assignment_id, contract="PERMANENT", provider=None, **overrides
) -> dict:
    return {"id": assignment_id, "type": contract, "provider_id": provider, **overrides}


def make_detail(
    detail_id=12,
    first=2,
    last=2,
    quantity=1,
    schedule=1,
    contract="PERMANENT",
    **overrides,
) -> dict:
    return {
        "id": detail_id,
        "relationship_type": contract,
        "schedule_id": schedule,
        "request_quantity": quantity,
        "from_date": march_date(first),
        "to_date": march_date(last),
        "status": "APPROVED",
        **overrides,
    }


def make_request(*details, facility="A") -> dict:
    return {
        "requirement_id": next(_id_counter),
        "facility": facility,
        "staff_requirement_details": list(details),
    }


def make_booking(person=1, detail_id="12", first=2, last=2, **overrides) -> dict:
    return {
        "roster_id": next(_id_counter),
        "person_id": person,
        "staff_requirement_detail_id": detail_id,
        "from_date": march_date(first),
        "to_date": march_date(last),
        **overrides,
    }


def make_schedule(
    schedule_id=1, cycle_days=1, workable=(1,), start=1, **overrides
) -> dict:
    """Build a shift schedule row, defaulting to one workable shift per day."""
    shifts = [{"cycle_day": day, "workable": True} for day in workable]
    cycle = {"cycle_days": cycle_days, "schedule_shifts": shifts}
    return {
        "id": schedule_id,
        "start_date": march_date(start),
        "schedule": cycle,
        **overrides,
    }


def listing(dashboard=1, facility="A") -> dict:
    return {"dashboard_id": dashboard, "facility_id": facility}


def alias(old_code, new_code) -> dict:
    return {"old_code": old_code, "new_code": new_code}


def make_leave(person=1, first=32, last=32, status="GRANTED") -> dict:
    date_range = {"from_date": march_date(first), "to_date": march_date(last)}
    return {
        "leave_id": next(_id_counter),
        "person_id": person,
        "status": status,
        **date_range,
    }


def limit(contract="PERMANENT", per_week=5, in_a_row=6) -> dict:
    return {
        "contract_type": contract,
        "max_days_per_week": per_week,
        "max_consecutive_days": in_a_row,
    }


def make_report_row(day, facility="A", contract=None, value=1.0) -> dict:
    """Build a published report row with all seven metrics set to `value`."""
    key = {
        "fecha": march_date(day).isoformat(),
        "facility_id": facility,
        "tipo_contratacion": contract,
    }
    return key | dict.fromkeys(METRICS, value)


def make_wrapped_json(*rows, data_end) -> str:
    return json.dumps({"rows": rows, "data_end": march_date(data_end).isoformat()})


def snapshot(dashboard, day, content) -> dict:
    """Build a row for a dated snapshot file, or for the latest copy (`data.json`) if `day` is None."""
    file_name = "data.json" if day is None else f"data_{march_date(day)}.json"
    return {"dashboard_id": dashboard, "file_name": file_name, "content": content}
