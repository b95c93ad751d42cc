"""Named queries that backfill each streaming job from a ``Dataset`` directory."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbscope.cleaning.events import EVENT_KEY
from kerbscope.plans.study import Study
from kerbscope.session import new_work_folder, parallelism
from kerbscope.sources.dataset import Dataset
from kerbscope.sources.run_folder import RunFolder
from kerbscope.sources.schema import RECORD_SCHEMA, UPDATE_SCHEMA
from kerbscope.streaming import event_jobs
from kerbscope.streaming.arrivals import Inbox, StateSizing, split_into_batches, replay
from kerbscope.streaming.validation_job import ValidationMatchJob

_NUM_BATCHES = 3
_EVENT_COLUMNS = (
    "id",
    "latitude",
    "longitude",
    "vehicle_number",
    "police_station",
    "created_datetime",
    "validation_timestamp",
)


def stream_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean streamed records, writing each event once no matter how late its duplicates arrive."""
    job_factory = partial(event_jobs.CleanEventsJob, columns=_EVENT_COLUMNS)
    return _run_backfill(job_factory, Dataset(spark, data_dir)).select(
        "source_order", "violation", *_EVENT_COLUMNS
    )


def stream_cell_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count events and distinct vehicles per grid cell and hour."""
    return _run_backfill(event_jobs.CellHoursJob, Dataset(spark, data_dir))


def stream_chronic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per vehicle when its fifth parking record arrives."""
    return _run_backfill(event_jobs.ChronicAlertsJob, Dataset(spark, data_dir))


def stream_hotspot_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new events per day and hotspot of the latest ranking, and those in unknown cells."""
    study = Study.of(spark, data_dir).keeping_events(*EVENT_KEY, "vehicle_number")
    run = RunFolder(spark)
    run.save(
        events=study.events,
        clustered_cells=study.clustered_cells,
        ranked_hotspots=study.ranked,
    )
    job = event_jobs.HotspotActivityJob(
        run, new_work_folder(spark, "stream"), study.settings
    )
    inbox = Inbox(spark, f"{job.folder}/inbox", UPDATE_SCHEMA)
    batches = split_into_batches(
        Dataset(spark, data_dir).updates.select(*job.inputs),
        "delivery_no",
        _NUM_BATCHES,
    )
    replay(
        {inbox: batches},
        lambda: job.start(inbox.stream(), sizing=_get_backfill_sizing(spark)),
    )
    return job.result()


def stream_validation_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unvalidated tickets to updates validating them within 14 days, keeping unmatched tickets."""
    dataset = Dataset(spark, data_dir)
    job = ValidationMatchJob(spark, new_work_folder(spark, "stream"))
    record_inbox = Inbox(spark, f"{job.folder}/records", RECORD_SCHEMA)
    update_inbox = Inbox(spark, f"{job.folder}/updates", UPDATE_SCHEMA)
    batches = {
        record_inbox: split_into_batches(
            dataset.records.select(*job.record_inputs), "source_order", _NUM_BATCHES
        ),
        update_inbox: split_into_batches(
            dataset.updates.select(*job.update_inputs), "delivery_no", _NUM_BATCHES
        ),
    }
    replay(
        batches,
        lambda: job.start(
            record_inbox.stream(),
            update_inbox.stream(),
            sizing=_get_backfill_sizing(spark),
        ),
    )
    return job.result()


def _run_backfill(
    job_factory: Callable[..., event_jobs.EventJob], dataset: Dataset
) -> DataFrame:
    job = job_factory(
        dataset.spark, new_work_folder(dataset.spark, "stream"), dataset.settings
    )
    inbox = Inbox(dataset.spark, f"{job.folder}/inbox", RECORD_SCHEMA)
    batches = split_into_batches(
        dataset.records.select(*job.inputs), "source_order", _NUM_BATCHES
    )
    replay(
        {inbox: batches},
        lambda: job.start(inbox.stream(), sizing=_get_backfill_sizing(dataset.spark)),
    )
    return job.result()


def _get_backfill_sizing(spark: SparkSession) -> StateSizing:
    """Use one state partition per core, since a backfill starts and finishes on the same cluster."""
    return StateSizing(state_partitions=parallelism(spark))
