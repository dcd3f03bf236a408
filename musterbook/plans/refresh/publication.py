"""Publish dashboards: the payload embedded in each page, the dated snapshot, and the latest snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, count, lit, struct, to_json

from musterbook.functions.json_values import report_row_json
from musterbook.functions.numbers import coalesce_zero
from musterbook.operators.coverage import compute_coverage
from musterbook.operators.facilities import get_dashboard_ids, expand_per_dashboard
from musterbook.operators.refresh import snapshot_sort_order
from musterbook.settings import Run
from musterbook.sources.dashboard_folders import DashboardFileStore
from musterbook.sources.snapshot_json import LATEST_FILE, dated_file_name
from musterbook.sources.tables import Tables
from musterbook.workspace import materialize

PAYLOAD_ROWS_FILE = "rows.json"
PAYLOAD_SUMMARY_FILE = "summary.json"


@dataclass(frozen=True)
class Publication:
    """The `documents` (`dashboard_id, row_count, data_end`) to publish and their report `rows`.

    Both must be materialized so that a retried task writes the same bytes, even if the source history has since
    been overwritten. The write steps run in the order defined below. Each step is idempotent and copies from the
    output of the previous one.
    """

    documents: DataFrame
    rows: DataFrame
    order: Sequence[Column]
    day: date
    payloads: DashboardFileStore

    @classmethod
    def from_sources(
        cls, tables: Tables, run: Run, payload_store: DashboardFileStore
    ) -> Publication:
        """Build a publication of every dashboard for the full period, ignoring any existing history."""
        rows = materialize(
            expand_per_dashboard(
                compute_coverage(tables, run), tables.dashboard_facility
            )
        )
        dashboard_stats = rows.groupBy("dashboard_id").agg(
            count("*").alias("row_count"), F.max("fecha").alias("data_end")
        )
        documents = (
            get_dashboard_ids(tables.dashboard_facility)
            .join(dashboard_stats, "dashboard_id", "left")
            .withColumns(
                {
                    "row_count": coalesce_zero("row_count"),
                    "data_end": coalesce("data_end", lit(run.period.end)),
                }
            )
        )
        return cls(
            materialize(documents), rows, snapshot_sort_order(), run.day, payload_store
        )

    def write_payloads(self) -> None:
        """Write each dashboard's rows as a compact JSON array, plus a summary file with `row_count` and `data_end`."""
        self.payloads.write_lists(
            self.documents, PAYLOAD_ROWS_FILE, self.rows, report_row_json(), self.order
        )
        summary = to_json(struct("row_count", "data_end"))
        self.payloads.write(
            self.documents.withColumns(
                {"file_name": lit(PAYLOAD_SUMMARY_FILE), "content": summary}
            )
        )

    def write_dated(self, snapshot_store: DashboardFileStore) -> None:
        envelope = lit('{"rows":'), concat(lit(',"data_end":"'), "data_end", lit('"}'))
        snapshot_store.copy(
            self.documents,
            dated_file_name(self.day),
            self.payloads,
            PAYLOAD_ROWS_FILE,
            around=envelope,
        )

    def write_latest(self, snapshot_store: DashboardFileStore) -> None:
        snapshot_store.copy(
            self.documents, LATEST_FILE, snapshot_store, dated_file_name(self.day)
        )

    def publish(self, snapshot_store: DashboardFileStore) -> None:
        self.write_payloads()
        self.write_dated(snapshot_store)
        self.write_latest(snapshot_store)
