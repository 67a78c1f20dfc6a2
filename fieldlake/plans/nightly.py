"""Orchestration of the main batch jobs as a single resumable run."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from functools import partial
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.times import timestamp_literal
from fieldlake.plans import attendance, ingest, outbox, sales, tickets, visits, webhooks
from fieldlake.sources.readers import check_inputs
from fieldlake.sources.schemas import INPUT_TABLES
from fieldlake.sources.tables import Store

_UNUSED_TABLES = ("change_receipts", "visit_callbacks")
# Maps each dependent job to the upstream job whose table it reads.
_JOB_DEPENDENCIES = {
    "visit_compliance_report": "visit_geofence_scoring",
    "employee_activity_counts": "sales_attribution",
}


class RunManifest:
    """Tracks a run's completed jobs and the row counts of their output tables."""

    def __init__(self, store: Store, run_time: datetime):
        self._store = store
        self._table = store.table("run_manifest", ["run_time", "job"])
        self._run_time = timestamp_literal(run_time)
        self._writing = Lock()

    def entries(self) -> DataFrame:
        """Return one row per completed job."""
        return (
            self._table.read()
            .filter(F.col("run_time") == self._run_time)
            .drop("run_time")
        )

    def finished_jobs(self) -> set[str]:
        """Return the names of the completed jobs."""
        return (
            {entry.job for entry in self.entries().collect()}
            if self._table.exists()
            else set()
        )

    def record(self, job_name: str) -> None:
        """Mark a job as completed. Call only after all of its tables are written."""
        job_output = self._store.table(job_name).read()
        entry = job_output.agg(
            self._run_time.alias("run_time"),
            F.lit(job_name).alias("job"),
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT tenant_id) AS tenant_count"),
        )
        with self._writing:
            self._table.append(entry)


def nightly_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    run_time: datetime,
    only: Sequence[str] | None = None,
    jobs_at_once: int = 3,
) -> DataFrame:
    """Run the main jobs, or those named in ``only``, and return their output row counts.

    A job is recorded in the run manifest once its tables are written. A rerun with the same
    ``run_time`` skips the recorded jobs and restarts the others from the beginning.
    If a job fails, those that do not depend on it still finish before the error is raised.
    """
    check_inputs(
        spark, input_dir, (name for name in INPUT_TABLES if name not in _UNUSED_TABLES)
    )
    store = Store(spark, output_dir)
    jobs = _build_jobs(store, input_dir, run_time)
    manifest = RunManifest(store, run_time)
    selected = set(only or jobs)
    if unknown := selected - set(jobs):
        raise ValueError(f"Not part of the nightly run: {', '.join(sorted(unknown))}")
    pending = {
        *selected,
        *(_JOB_DEPENDENCIES.get(name) for name in selected),
    } - manifest.finished_jobs()

    def run_job(name: str, upstream: Future | None) -> None:
        if upstream:
            upstream.result()
        jobs[name]()
        manifest.record(name)

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(jobs_at_once) as pool:
        for name in (name for name in jobs if name in pending):
            task = inheritable_thread_target(spark)(run_job)
            futures[name] = pool.submit(
                task, name, futures.get(_JOB_DEPENDENCIES.get(name))
            )
    for future in futures.values():
        future.result()
    return manifest.entries()


def _build_jobs(
    store: Store, input_dir: str, run_time: datetime
) -> dict[str, Callable[[], object]]:
    """Return the jobs in dependency order. Each writes a table with the same name as the job."""
    job_args = (store.spark, input_dir, store.path)

    def ingest_visits() -> None:
        store.table("visit_ingest").replace(ingest.visit_ingest(*job_args))

    def report_compliance() -> None:
        visits.store_compliance_report(store, visits.get_score_table(store).read())

    def count_activity() -> None:
        sales.store_activity_counts(
            store, input_dir, sales.get_attribution_table(store).read()
        )

    return {
        "visit_ingest": ingest_visits,
        "visit_geofence_scoring": partial(visits.visit_geofence_scoring, *job_args),
        "visit_compliance_report": report_compliance,
        "attendance_build": partial(attendance.attendance_build, *job_args),
        "punch_site_audit": partial(attendance.punch_site_audit, *job_args),
        "sales_attribution": partial(sales.sales_attribution, *job_args),
        "employee_activity_counts": count_activity,
        "outbox_publish": partial(outbox.outbox_publish, *job_args, run_time),
        "webhook_delivery_audit": partial(webhooks.webhook_delivery_audit, *job_args),
        "ticket_redemption": partial(tickets.ticket_redemption, *job_args),
    }
