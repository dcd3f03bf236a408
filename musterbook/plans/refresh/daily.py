"""Orchestrate the daily dashboard refresh, from selecting history files to logging outcomes."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from musterbook.columns import REPORT_COLUMNS
from musterbook.operators.facilities import (
    Facilities,
    Renames,
    get_dashboard_ids,
    to_facility_df,
    to_rename_df,
)
from musterbook.operators.frames import union_by_name
from musterbook.operators.refresh import (
    RefreshMode,
    merge_history,
    compute_missing_rows,
    outcomes,
    plan_refresh,
    read_history,
)
from musterbook.plans.refresh.publication import Publication
from musterbook.plans.refresh.records import RunLogStore
from musterbook.settings import Run
from musterbook.sources.dashboard_folders import (
    DashboardFileStore,
    SingleDashboardFileStore,
    open_dashboard_store,
)
from musterbook.sources.tables import Tables
from musterbook.workspace import materialize, stored

logger = logging.getLogger(__name__)


class DashboardRefreshError(RuntimeError):
    """Raised when some dashboards have an unusable history file. All other dashboards were refreshed."""


@dataclass(frozen=True)
class RefreshResult:
    """The published `rows` with their `data_end`, a `log` with one row per dashboard, and counts by status."""

    rows: DataFrame
    log: DataFrame
    statuses: dict[str, int]
    errors_dir: str

    @property
    def failed(self) -> int:
        return self.statuses.get("failed", 0)

    def raise_for_failures(self) -> None:
        if self.failed:
            raise DashboardRefreshError(
                f"{self.failed} dashboards failed; their files and causes are in {self.errors_dir}"
            )


@dataclass(frozen=True)
class PreparedRefresh:
    """A refresh that is fully computed but has not published any files yet."""

    outcomes: DataFrame
    publication: Publication
    snapshots: DashboardFileStore

    @classmethod
    def prepare(
        cls,
        tables: Tables,
        run: Run,
        mode: RefreshMode,
        output_dir: str,
        store_dir: str | None = None,
        store_cls: type[DashboardFileStore] = DashboardFileStore,
    ) -> PreparedRefresh:
        snapshot_store = open_dashboard_store(
            tables.spark, store_dir or f"{output_dir}/snapshots", store_cls
        )
        if store_dir:
            files_df = snapshot_store.listing(
                get_dashboard_ids(tables.dashboard_facility), mode.history_files(run)
            )
            merged_df, log_df = _compute_refresh(
                files_df, tables, run, mode, snapshot_store
            )
        else:
            merged_df, log_df = _compute_refresh(
                tables.snapshot_file, tables, run, mode
            )

        docs_df = log_df.filter("published").selectExpr(
            "dashboard_id", "merged_rows AS row_count", "data_end"
        )
        payload_store = open_dashboard_store(
            tables.spark, f"{output_dir}/payloads", store_cls
        )
        return cls(
            log_df,
            Publication(docs_df, merged_df, mode.row_order(), run.day, payload_store),
            snapshot_store,
        )

    def complete(self, run_log: RunLogStore) -> RefreshResult:
        """Publish the snapshots, then log each dashboard's outcome."""
        self.publication.publish(self.snapshots)
        statuses = dict(self.outcomes.groupBy("status").count().collect())
        run_log.finished(self.outcomes, "failed" in statuses)
        logger.log(
            logging.WARNING if "failed" in statuses else logging.INFO,
            "dashboards by status: %s",
            statuses,
        )

        joined_df = self.publication.rows.join(
            self.publication.documents, "dashboard_id"
        )
        report_df = joined_df.select("dashboard_id", *REPORT_COLUMNS, "data_end")
        return RefreshResult(
            report_df,
            self.outcomes.drop("source_file", "cause"),
            statuses,
            run_log.last_errors.path,
        )


def refresh_dashboards(
    tables: Tables,
    run: Run,
    mode: RefreshMode,
    output_dir: str,
    store_dir: str | None = None,
) -> RefreshResult:
    """Refresh every dashboard from its watermark to the end of the run's period.

    If `store_dir` is set, history is read from its dashboard directories and new snapshots are written there.
    Otherwise, history is read from the `snapshot_file` table and snapshots go to `<output_dir>/snapshots`. Payloads
    and `RunLogStore` records always go to `output_dir`. A run interrupted at any point can safely be rerun.

    A failed dashboard's files are left unchanged; see `RefreshResult.failed`. A fatal job error, such as a missing
    table, is logged with its traceback and re-raised.
    """
    run_log = RunLogStore(tables.spark, output_dir, run.day, mode.name)
    with run_log.watching():
        return PreparedRefresh.prepare(
            tables, run, mode, output_dir, store_dir
        ).complete(run_log)


def refresh_folder(
    tables: Tables,
    run: Run,
    mode: RefreshMode,
    output_dir: str,
    store_dir: str,
    facilities: Facilities,
    renames: Renames | None = None,
) -> RefreshResult:
    """Like `refresh_dashboards`, for one dashboard that covers `facilities` and has snapshots directly in `store_dir`.

    The dashboard and alias tables are not read. `renames` only applies in the mode that renames facility codes.
    """
    run_log = RunLogStore(tables.spark, output_dir, run.day, mode.name)
    with run_log.watching():
        inputs = tables.replace(
            dashboard_facility=_build_single_dashboard_listings(
                tables.spark, facilities
            ),
            facility_alias=to_rename_df(
                tables.spark, {} if renames is None else renames
            ),
        )
        return PreparedRefresh.prepare(
            inputs, run, mode, output_dir, store_dir, SingleDashboardFileStore
        ).complete(run_log)


def _build_single_dashboard_listings(
    spark: SparkSession, facilities: Facilities
) -> DataFrame:
    """Build the facility mapping for dashboard 0. A null-facility row keeps the dashboard if `facilities` is empty."""
    facilities_df = to_facility_df(spark, facilities).withColumn("dashboard_id", lit(0))
    return union_by_name(SingleDashboardFileStore.dashboard(spark), facilities_df)


@stored
def _compute_refresh(
    files: DataFrame,
    tables: Tables,
    run: Run,
    mode: RefreshMode,
    store: DashboardFileStore | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to publish and each dashboard's outcome, materialized to break lineage to the history files."""
    history = read_history(files, run, mode, store.contents if store else lambda df: df)
    plan_df = materialize(plan_refresh(tables, run, mode, history))
    merged_df = materialize(
        merge_history(
            history,
            mode,
            plan_df,
            materialize(compute_missing_rows(tables, run, mode, plan_df)),
        )
    )
    return merged_df, outcomes(run, mode, plan_df, merged_df)
