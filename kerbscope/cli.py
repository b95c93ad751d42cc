"""Find, rank and patrol hotspots of parking violations."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kerbscope.catalog import get_named_queries
from kerbscope.dashboard.saved_run import Dashboard, build_what_if_panels
from kerbscope.features.cells import ALL_MEASURES
from kerbscope.hotspots.clustering import NoHotspotsError
from kerbscope.incremental.restating import RestatedEvents
from kerbscope.incremental.store import RecordStore
from kerbscope.plans import recurring, runs
from kerbscope.plans.publishing import PublishedRuns, resolve_run
from kerbscope.plans.study import Study
from kerbscope.session import build_session
from kerbscope.settings import DEFAULTS, Settings
from kerbscope.sources import formats
from kerbscope.sources.csv_exports import EXPORT_PATTERN
from kerbscope.sources.run_folder import RunFolder
from kerbscope.sources.schema import RECORD_SCHEMA, UPDATE_SCHEMA
from kerbscope.streaming import event_jobs
from kerbscope.streaming.arrivals import AVAILABLE_NOW_TRIGGER, Inbox, StateSizing
from kerbscope.streaming.validation_job import ValidationMatchJob

# Settings with a dedicated CLI flag. Any setting can also be set through --settings.
_SETTING_OPTIONS = {
    "eps_km": float,
    "min_samples": int,
    "top_k": int,
    "units": int,
    "time_zone": str,
}

_RECORD_JOBS = {
    "clean-events": event_jobs.CleanEventsJob,
    "cell-hours": event_jobs.CellHoursJob,
    "chronic-alerts": event_jobs.ChronicAlertsJob,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. User-correctable errors exit with a one-line message."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in get_named_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    try:
        options.command(spark or build_session(), options)
    except (AnalysisException, NoHotspotsError, OSError, ValueError) as error:
        raise SystemExit(f"kerbscope: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbscope", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., None], help_text: str = ""
    ) -> argparse.ArgumentParser:
        help_text = help_text or handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        return subparser

    run = _add_run_options(add_command("run", _run), reads_records=True)
    run.add_argument(
        "--stages", nargs="+", choices=runs.STAGE_NAMES, default=runs.STAGE_NAMES
    )
    for stage in runs.STAGES:
        stage_parser = add_command(
            stage.name,
            _run,
            f"Run only the stage that saves {', '.join(stage.tables)}.",
        )
        _add_run_options(stage_parser, reads_records=stage.step is None).set_defaults(
            stages=[stage.name]
        )

    _add_run_options(add_command("publish", _publish), reads_records=True)
    add_command("resume", _resume).add_argument(
        "folder", help="the folder of the interrupted run"
    )
    add_command("dashboard", _dashboard).add_argument(
        "folder", help="a finished or published run"
    )

    what_if = add_command("what-if", _what_if)
    what_if.add_argument("folder", help="the folder of a run with a current ranking")
    what_if.add_argument(
        "cluster_id", type=int, help="the hotspot to clear, one of the top 50"
    )

    refresh = add_command("refresh", _refresh)
    refresh.add_argument("folder", help="the folder of a finished run")
    refresh.add_argument(
        "--updates", required=True, help="a Parquet table of later deliveries"
    )

    merge = _add_setting_options(add_command("merge", _merge))
    merge.add_argument("folder", help="where the growing tables are kept")
    merge.add_argument("--records", help="the Parquet table of the first load")
    merge.add_argument("--updates", help="a Parquet table of later deliveries")
    merge.add_argument(
        "--compact", action="store_true", help="save snapshots for faster reads"
    )

    restate = _add_setting_options(add_command("restate", _restate))
    restate.add_argument("folder", help="where the events are kept by month")
    restate.add_argument("--records", help="the Parquet table of the first load")
    restate.add_argument("--updates", help="a Parquet table of later deliveries")

    period = _add_setting_options(add_command("period", _period))
    period.add_argument("folder", help="where the events are kept by month")
    period.add_argument(
        "first", type=date.fromisoformat, help="the first day, as 2025-04-01"
    )
    period.add_argument(
        "last", type=date.fromisoformat, help="the last day, which is included"
    )
    period.add_argument(
        "--out", help="save the ranking here instead of showing its first rows"
    )

    stream = _add_setting_options(add_command("stream", _stream))
    stream.add_argument(
        "job", choices=[*_RECORD_JOBS, "hotspot-activity", "validation-matches"]
    )
    stream.add_argument("folder", help="where the job keeps its tables and checkpoint")
    stream.add_argument("--records", help="the folder in which records arrive")
    stream.add_argument("--updates", help="the folder in which updates arrive")
    stream.add_argument("--run", help="the finished run whose hotspots are watched")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument(
        "--compact", action="store_true", help="first save snapshots of its tables"
    )
    stream.add_argument(
        "--state-partitions", type=int, help="the state stores of a new stream"
    )
    stream.add_argument(
        "--salts", type=int, help="the shares into which a join splits each id"
    )

    query = add_command("query", _query)
    query.add_argument("name", choices=get_named_queries(), metavar="name")
    query.add_argument("data", help="the folder of the input tables")
    query.add_argument(
        "--out", help="save the result here instead of showing its first rows"
    )
    query.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )

    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    return parser


def _add_setting_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--settings", type=Path, help="JSON file with fields of Settings"
    )
    for setting, arg_type in _SETTING_OPTIONS.items():
        parser.add_argument("--" + setting.replace("_", "-"), type=arg_type)
    return parser


def _add_run_options(
    parser: argparse.ArgumentParser, reads_records: bool
) -> argparse.ArgumentParser:
    parser.add_argument("folder", help="where the stages keep their outputs")
    parser.set_defaults(csv=None, table=None)
    if reads_records:
        source_group = parser.add_mutually_exclusive_group()
        source_group.add_argument(
            "--csv", help="a CSV export, compressed or not, or a folder of them"
        )
        source_group.add_argument("--table", help="a Parquet table of loaded records")
        parser.add_argument(
            "--pattern", default=EXPORT_PATTERN, help="file names to search for"
        )
    return _add_setting_options(parser)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected stages (all five by default) and print their statistics."""
    run = RunFolder(spark, options.folder)
    source = _resolve_source(options)
    # Stages that read saved outputs default to the settings that produced those outputs.
    settings = _resolve_settings(
        options, DEFAULTS if source else runs.load_last_settings(run)
    )
    runs.run_stages(run, settings, source, options.stages)
    _print_json(runs.combined_statistics(run, options.stages))


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run all five stages and publish their outputs atomically once all have completed."""
    run = PublishedRuns(spark, options.folder).publish(
        _resolve_source(options), _resolve_settings(options)
    )
    _print_json(runs.combined_statistics(run))


def _resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Resume an interrupted run from its saved tables."""
    run = RunFolder(spark, options.folder)
    runs.resume(run)
    _print_json(runs.combined_statistics(run))


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the dashboard tables for a completed run."""
    _print_panels(Dashboard.load(resolve_run(spark, options.folder)).panels())


def _what_if(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the impact removed and the hotspots remaining if one hotspot of a run is cleared."""
    _print_panels(
        build_what_if_panels(resolve_run(spark, options.folder), options.cluster_id)
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply updates to a completed run and show the rank changes of patrolled hotspots."""
    run = RunFolder(spark, options.folder)
    recurring.refresh_run(
        run, spark.read.schema(UPDATE_SCHEMA).parquet(options.updates)
    )
    patrolled = run.load("rank_changes").where("route_id IS NOT NULL")
    _print_panels({"patrolled_hotspots": patrolled.orderBy("rank")})


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge an initial load or incremental updates into saved events, record versions and cells."""
    store = RecordStore(spark, options.folder, _resolve_settings(options))
    if options.records:
        store.load(spark.read.schema(RECORD_SCHEMA).parquet(options.records))
    if options.updates:
        store.update(spark.read.schema(UPDATE_SCHEMA).parquet(options.updates))
    if options.compact:
        store.compact()


def _restate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store events partitioned by month and apply corrections from incremental updates."""
    store = RestatedEvents(spark, options.folder, _resolve_settings(options))
    if options.records:
        store.load(spark.read.schema(RECORD_SCHEMA).parquet(options.records))
    if options.updates:
        store.correct(spark.read.schema(UPDATE_SCHEMA).parquet(options.updates))


def _period(spark: SparkSession, options: argparse.Namespace) -> None:
    """Detect and rank hotspots for a date range from the events partitioned by month."""
    store = RestatedEvents(spark, options.folder, _resolve_settings(options))
    events = store.between(options.first, options.last)
    ranked_hotspots = Study(events, store.settings, measures=ALL_MEASURES).ranked
    if options.out:
        formats.save(ranked_hotspots, options.out, replace=False)
    else:
        ranked_hotspots.orderBy("rank").show(truncate=False)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job over the files that have arrived since it last ran."""

    def require_option(option: str) -> str:
        if getattr(options, option) is None:
            raise ValueError(f"The job {options.job} needs --{option}.")
        return getattr(options, option)

    def read_stream(option: str) -> DataFrame:
        schema = RECORD_SCHEMA if option == "records" else UPDATE_SCHEMA
        return Inbox(spark, require_option(option), schema).stream()

    settings = _resolve_settings(options)
    if options.job in _RECORD_JOBS:
        job = _RECORD_JOBS[options.job](spark, options.folder, settings)
        inputs = ["records"]
    elif options.job == "hotspot-activity":
        run = RunFolder(spark, require_option("run"))
        job = event_jobs.HotspotActivityJob(
            run, options.folder, runs.load_last_settings(run)
        )
        inputs = ["updates"]
    else:
        job = ValidationMatchJob(spark, options.folder)
        inputs = ["records", "updates"]
    if options.compact and isinstance(job, event_jobs.EventJob):
        job.compact()
    trigger = (
        {"processingTime": options.every} if options.every else AVAILABLE_NOW_TRIGGER
    )
    sizing = StateSizing(options.state_partitions, options.salts)
    job.start(*map(read_stream, inputs), trigger, sizing).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query against a directory of input tables."""
    result = get_named_queries()[options.name](spark, options.data)
    if options.out:
        formats.save(result, options.out, options.format, replace=False)
    else:
        result.show(truncate=False)


def _resolve_source(options: argparse.Namespace) -> runs.Step | None:
    if options.csv:
        return runs.csv_source(options.csv, options.pattern)
    return runs.table_source(options.table) if options.table else None


def _resolve_settings(
    options: argparse.Namespace, base: Settings = DEFAULTS
) -> Settings:
    if options.settings:
        file_overrides = json.loads(options.settings.read_text(encoding="utf-8"))
        base = Settings.from_dict({**asdict(base), **file_overrides})
    cli_overrides = {name: getattr(options, name) for name in _SETTING_OPTIONS}
    return replace(
        base,
        **{name: value for name, value in cli_overrides.items() if value is not None},
    )


def _print_panels(panels: Mapping[str, DataFrame]) -> None:
    for title, panel in panels.items():
        print(title)
        panel.show(panel.count(), truncate=False)


def _print_json(single_row: DataFrame) -> None:
    row_json = single_row.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false'))"
    ).first()[0]
    print(json.dumps(json.loads(row_json), indent=2, ensure_ascii=False))
