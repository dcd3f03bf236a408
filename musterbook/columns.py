"""Column names of the coverage report. Dashboards read them from the published snapshots, so they must not change."""

# The report grain: date, facility and contract type.
REPORT_KEY = ("fecha", "facility_id", "tipo_contratacion")

# The seven metrics, in the order in which they are published.
REQUESTED_WORKABLE = "quantidade_hc_solicitado_workable"
REQUESTED_TOTAL = "quantidade_hc_solicitado_total"
ROSTERED_WORKABLE = "quantidade_hc_rosterizado_workable"
ROSTERED_TOTAL = "quantidade_hc_rosterizado_total"
PRESENT_WITH_PROVIDER = "reps_presentes_con_turno_con_provider"
PRESENT_WITHOUT_PROVIDER = "reps_presentes_con_turno_sin_provider"
PRESENT_WITHOUT_SHIFT = "reps_presentes_sin_turno"

REQUESTED_METRICS = (REQUESTED_WORKABLE, REQUESTED_TOTAL)
ROSTERED_METRICS = (ROSTERED_WORKABLE, ROSTERED_TOTAL)
PRESENT_METRICS = (
    PRESENT_WITH_PROVIDER,
    PRESENT_WITHOUT_PROVIDER,
    PRESENT_WITHOUT_SHIFT,
)
METRICS = REQUESTED_METRICS + ROSTERED_METRICS + PRESENT_METRICS

REPORT_COLUMNS = REPORT_KEY + METRICS

# Maps a timecard's `presence_class` to the metric it counts toward.
METRIC_BY_CLASS = {
    "shift_provider": PRESENT_WITH_PROVIDER,
    "shift_no_provider": PRESENT_WITHOUT_PROVIDER,
    "no_shift": PRESENT_WITHOUT_SHIFT,
}
