"""Pipeline orchestration: run all stages, run a subset, or resume an earlier run.

Each stage writes a metadata file to the run folder when it starts and when it finishes. A later run
uses this metadata to distinguish complete outputs from partially written ones, and from ones that
are stale because an upstream stage has since been rerun.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from kerbscope.functions.literals import text
from kerbscope.operators.frames import aggregate, with_scalars
from kerbscope.plans import stages
from kerbscope.settings import DEFAULTS, Settings
from kerbscope.sources import storage
from kerbscope.sources.csv_exports import EXPORT_PATTERN
from kerbscope.sources.dataset import Dataset
from kerbscope.sources.formats import MissingOutputError
from kerbscope.sources.run_folder import RunFolder

Step = Callable[[RunFolder, Settings], None]


@dataclass(frozen=True)
class Stage:
    """A pipeline stage and its outputs. Cleaning has no fixed ``step``; the source supplies it."""

    name: str
    tables: tuple[str, ...]
    statistics: str
    step: Step | None = None


STAGES = (
    Stage("cleaning", ("events",), "cleaning_stats"),
    Stage(
        "features",
        ("cells", "offenders", "hour_counts", "weekday_counts"),
        "feature_stats",
        stages.build_features,
    ),
    Stage(
        "clustering",
        ("clustered_cells", "hotspots"),
        "clustering_stats",
        stages.detect_hotspots,
    ),
    Stage("scoring", ("ranked_hotspots",), "scoring_stats", stages.rank_hotspots),
    Stage("patrols", ("routes", "stops"), "patrol_stats", stages.plan_patrols),
)
STAGE_NAMES = tuple(stage.name for stage in STAGES)


@dataclass(frozen=True)
class _StageMetadata:
    run_no: int = 0
    finished: bool = False
    settings: Settings = DEFAULTS


def table_source(path: str, updates: str | None = None) -> Step:
    """Return a cleaning step that reads a Parquet table, then an optional ``updates`` table."""
    return partial(stages.clean_table, path=path, updates=updates)


def csv_source(path: str, pattern: str = EXPORT_PATTERN) -> Step:
    """Return a cleaning step that reads a plain or compressed CSV file, or a folder of them."""
    return partial(stages.clean_exports, path=path, pattern=pattern)


def run_stages(
    run: RunFolder,
    settings: Settings = DEFAULTS,
    source: Step | None = None,
    names: Sequence[str] = STAGE_NAMES,
) -> None:
    """Run the named stages in order. A failure aborts the run and leaves earlier outputs intact."""
    if unknown := set(names) - set(STAGE_NAMES):
        raise ValueError(
            f"Unknown stages {sorted(unknown)}; choose from {STAGE_NAMES}."
        )
    if STAGE_NAMES[0] in names and source is None:
        raise ValueError("Cleaning needs a source of raw records.")
    run_steps(
        run, settings, {s.name: s.step or source for s in STAGES if s.name in names}
    )


def run_steps(run: RunFolder, settings: Settings, steps: Mapping[str, Step]) -> None:
    """Run the given step for each named stage, writing stage metadata before and after it."""
    run.require_room(
        *(name for stage in STAGES for name in (*stage.tables, stage.statistics))
    )
    run_no = 1 + max(_read_metadata(run, stage).run_no for stage in STAGES)
    for stage in STAGES:
        if stage.name in steps:
            _write_metadata(run, stage, _StageMetadata(run_no, False, settings))
            steps[stage.name](run, settings)
            _write_metadata(run, stage, _StageMetadata(run_no, True, settings))


def run_dataset(
    dataset: Dataset,
    names: Sequence[str] = STAGE_NAMES,
    settings: Settings | None = None,
) -> RunFolder:
    """Run the named stages on a dataset's records, writing to a new working folder."""
    run = RunFolder(dataset.spark)
    run_stages(
        run,
        settings or dataset.settings,
        table_source(dataset.path("violation_records")),
        names,
    )
    return run


def finished_stages(run: RunFolder) -> list[Stage]:
    """Return the stages that precede the first one with incomplete or stale outputs."""
    finished, latest_run_no = [], 0
    for stage in STAGES:
        metadata = _read_metadata(run, stage)
        outputs = (*stage.tables, stage.statistics)
        if (
            not metadata.finished
            or metadata.run_no < latest_run_no
            or not all(map(run.has, outputs))
        ):
            break
        finished.append(stage)
        latest_run_no = metadata.run_no
    return finished


def require_finished(run: RunFolder, through: str = STAGE_NAMES[-1]) -> None:
    """Raise ``MissingOutputError`` unless the stages up to ``through`` are complete and current."""
    num_finished = len(finished_stages(run))
    if num_finished <= STAGE_NAMES.index(through):
        raise MissingOutputError(
            f"In {run.path}, the outputs of {STAGE_NAMES[num_finished]} and all later stages are missing "
            "or stale. Resume the run first."
        )


def load_last_settings(run: RunFolder) -> Settings:
    """Return the settings of the latest run in the folder, or the defaults if there was none."""
    return max(
        (_read_metadata(run, stage) for stage in STAGES), key=lambda meta: meta.run_no
    ).settings


def resume(run: RunFolder) -> list[str]:
    """Run the unfinished or stale stages with the latest settings and return their names.

    Raises:
        MissingOutputError: If cleaning has not finished, since resuming only reads saved tables.
    """
    num_finished = len(finished_stages(run))
    if num_finished == 0:
        raise MissingOutputError(
            f"{run.path} has no finished events table to resume from."
        )
    run_stages(run, load_last_settings(run), names=STAGE_NAMES[num_finished:])
    return list(STAGE_NAMES[num_finished:])


def combined_statistics(
    run: RunFolder, names: Sequence[str] = STAGE_NAMES
) -> DataFrame:
    """Combine the named stages' saved statistics into one row, with a struct column per stage."""
    stats_dfs = [
        run.load(stage.statistics).selectExpr(f"struct(*) AS {stage.name}")
        for stage in STAGES
        if stage.name in names
    ]
    return with_scalars(*stats_dfs)


def table_inventory(run: RunFolder) -> DataFrame:
    """List each table of the finished stages with its stage number, run number and row count."""
    count_dfs = [
        aggregate(
            run.load(table),
            table_name=text(table),
            stage=str(stage_no),
            written_by_run=str(_read_metadata(run, stage).run_no),
            row_count="count(*)",
        )
        for stage_no, stage in enumerate(finished_stages(run), start=1)
        for table in stage.tables
    ]
    if not count_dfs:
        raise MissingOutputError(f"No stage has finished in {run.path}.")
    return reduce(DataFrame.unionByName, count_dfs)


def _metadata_path(run: RunFolder, stage: Stage) -> str:
    return f"{run.path}/_stages/{stage.name}.json"


def _write_metadata(run: RunFolder, stage: Stage, metadata: _StageMetadata) -> None:
    storage.write_text(
        run.spark, _metadata_path(run, stage), json.dumps(asdict(metadata), indent=2)
    )


def _read_metadata(run: RunFolder, stage: Stage) -> _StageMetadata:
    """Read a stage's metadata. If the file is missing or truncated, the stage counts as not run."""
    payload = storage.read_json(run.spark, _metadata_path(run, stage))
    if payload is None:
        return _StageMetadata()
    return _StageMetadata(
        payload["run_no"], payload["finished"], Settings.from_dict(payload["settings"])
    )
