"""Explicit schemas. Without schema inference, planning a job does not open any files."""

from collections.abc import Iterable

from musterbook.columns import METRICS


def build_columns_ddl(data_type: str, column_names: Iterable[str]) -> str:
    return ", ".join(f"{name} {data_type}" for name in column_names)


REPORT_KEY_SCHEMA = "fecha date, facility_id string, tipo_contratacion string"
REPORT_SCHEMA = f"{REPORT_KEY_SCHEMA}, {build_columns_ddl('double', METRICS)}"

# Optional extra partition column for `timecard`. If present, it must hold the date of `applied_for`.
TIMECARD_PARTITION_COLUMN = "applied_day"

# Source table schemas, by table name.
SCHEMAS = {
    "timecard": """
        timecard_id bigint, employee_id bigint, applied_for timestamp_ntz, is_deleted boolean,
        absence struct<id: bigint>, assignment struct<id: bigint>, expected_work_day struct<facility_id: string>,
        punches array<struct<facility_id: string, punched_at: timestamp_ntz, direction: string>>,
        note string, loaded_at timestamp_ntz""",
    "employee_schedule": "id bigint, type string, provider_id bigint, is_deleted boolean, deleted_at timestamp_ntz",
    "staff_requirement": """
        requirement_id bigint, facility string,
        staff_requirement_details array<struct<
            id: bigint, relationship_type: string, schedule_id: bigint, request_quantity: bigint,
            from_date: date, to_date: date, status: string>>,
        created_at timestamp_ntz""",
    "roster": """
        roster_id bigint, person_id bigint, staff_requirement_detail_id string, from_date date, to_date date,
        deleted_at timestamp_ntz, created_at timestamp_ntz""",
    "shift_schedule": """
        id bigint, start_date date, is_deleted boolean,
        schedule struct<cycle_days: int, schedule_shifts: array<struct<cycle_day: int, workable: boolean>>>""",
    "dashboard_facility": "dashboard_id bigint, facility_id string",
    "snapshot_file": "dashboard_id bigint, file_name string, content string",
    "facility_alias": "old_code string, new_code string",
    "planned_leave": """
        leave_id bigint, person_id bigint, from_date date, to_date date, status string, created_at timestamp_ntz""",
    "work_time_limit": "contract_type string, max_days_per_week int, max_consecutive_days int",
}
