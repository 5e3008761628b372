"""Restartable weekly pipeline that builds the next master table from match snapshots."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from brandweave.entities.matches import DEFAULT_MATCH_SOURCES, DEFAULT_SEGMENT
from brandweave.functions.dates import format_change_time
from brandweave.plans.master_updates import master_apply_job, stored_master
from brandweave.plans.match_clusters import UNMATCHED_BRANDS, brand_cluster_job
from brandweave.plans.spelling_clusters import (
    CLUSTER_SIZE,
    CUTOFF,
    leftover_publish_job,
    string_cluster_job,
)
from brandweave.plans.staging import stage_match_delta
from brandweave.sources.files import (
    is_finished,
    mark_finished,
    read_metadata,
    write_metadata,
)
from brandweave.sources.tables import Data, Tables, read_tables
from brandweave.workspace import resolve_output_folder, scratch_scope

log = logging.getLogger(__name__)

INPUTS = (
    "match_snapshots",
    "product_dim",
    "store_priorities",
    "crawled_brands",
    "brand_master",
)
ASSIGNMENT_COLUMNS = (
    "cluster_id",
    "crawled_name",
    "standard_name",
    "source",
    "status",
    "user_id",
    "current_step",
)
RUN_SETTINGS_FILE = "_RUN_SETTINGS"


def weekly_run(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    segment: str = DEFAULT_SEGMENT,
    match_sources: Sequence[str] = DEFAULT_MATCH_SOURCES,
    stores: Sequence[str] | None = None,
    clean_dictionary: bool = False,
    cluster_size: int = CLUSTER_SIZE,
    cutoff: float = CUTOFF,
    run_time: datetime | None = None,
) -> DataFrame:
    """Stage inputs, cluster by match and spelling, publish and apply changes, and return the new master's assignments.

    Each stage reads the previous stage's output from `output_dir`, where the full master is also written. Use a
    separate folder per week: rerunning with the same one skips completed stages and keeps the original run time.
    `stores` defaults to those with a priority; `cluster_size` and `cutoff` configure spelling clustering.
    """
    tables = Tables(locations=dict(zip(INPUTS, read_tables(spark, data, *INPUTS))))
    folder = resolve_output_folder(spark, output_dir, "weekly_run")
    staging_options = {
        "segment": segment,
        "match_sources": list(match_sources),
        "clean_dictionary": clean_dictionary,
    }
    staging_options["stores"] = None if stores is None else list(stores)
    spelling_options = {"cluster_size": cluster_size, "cutoff": cutoff}
    run_time = _record_or_validate_settings(
        spark, folder, run_time, **staging_options, **spelling_options
    )
    publish_options = {
        "output_dir": folder,
        "staging_dir": f"{folder}/staging",
        "run_time": run_time,
    }
    stages = (
        (stage_match_delta, {"output_dir": f"{folder}/staging", **staging_options}),
        (brand_cluster_job, publish_options),
        (
            string_cluster_job,
            {
                "output_dir": folder,
                "pool_dir": f"{folder}/{UNMATCHED_BRANDS}",
                **spelling_options,
            },
        ),
        (leftover_publish_job, {**publish_options, "raw_dir": folder}),
        (master_apply_job, {"output_dir": folder, "run_dir": folder}),
    )
    for job, options in stages:
        marker_dir = f"{folder}/_stages/{job.__name__}"
        if is_finished(spark, marker_dir):
            log.info("skipping finished stage %s", job.__name__)
            continue
        log.info("running stage %s", job.__name__)
        with scratch_scope(spark):
            job(spark, tables, **options)
        mark_finished(spark, marker_dir)
    return stored_master(spark, folder).current().select(*ASSIGNMENT_COLUMNS)


def _record_or_validate_settings(
    spark: SparkSession, folder: str, run_time: datetime | None, **settings: object
) -> datetime:
    """Save the settings of a new run, or check that a restart matches the saved ones. Return the run time."""
    saved_settings = read_metadata(spark, f"{folder}/{RUN_SETTINGS_FILE}")
    settings["run_time"] = (
        saved_settings["run_time"]
        if saved_settings and run_time is None
        else format_change_time(run_time)
    )
    if saved_settings is None:
        write_metadata(spark, f"{folder}/{RUN_SETTINGS_FILE}", settings)
    elif saved_settings != settings:
        raise ValueError(f"{folder} holds a run with other settings: {saved_settings}")
    return datetime.fromisoformat(settings["run_time"])
