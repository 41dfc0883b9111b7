"""Refreshes the dashboard's six tables in a single resumable run."""

import logging
from collections.abc import Iterator
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mirante import folders
from mirante.plans.providers.registry import provider_registry
from mirante.plans.revenue.outputs import (
    revenue_by_activity,
    revenue_by_municipality,
    revenue_by_tax,
)
from mirante.plans.services.index import services_index
from mirante.plans.wellbeing.indicators import wellbeing_by_region
from mirante.sinks.publish import DEFAULT_RUN_DATE, read_write_metadata

log = logging.getLogger(__name__)


def refresh_stale_outputs(
    spark: SparkSession, data_dir: str, output_dir: str, run_date: date
) -> Iterator[str]:
    """Sequentially publish the outputs not yet refreshed for ``run_date``, yielding each name once it is up to date.

    An output is up to date if it has a marker file for that date. The marker is written last, inside the
    output directory, so it is removed when the directory is replaced. Any failure aborts the run.
    """
    jobs = {
        "provider_registry": partial(provider_registry, run_date=run_date),
        "revenue_by_activity": revenue_by_activity,
        "revenue_by_municipality": revenue_by_municipality,
        "revenue_by_tax": revenue_by_tax,
        "wellbeing_by_region": wellbeing_by_region,
        "services_index": services_index,
    }
    for name, publish in jobs.items():
        marker_path = f"{output_dir}/{name}/_REFRESHED_{run_date.isoformat()}"
        if folders.exists(spark, marker_path):
            log.info("%s is already finished for %s", name, run_date)
        else:
            publish(spark, data_dir, output_dir)
            folders.create_text_file(spark, marker_path)
            log.info("published %s", name)
        yield name


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Refresh the registry, revenue, well-being and services outputs, and return the record count of each write."""
    completed_jobs = refresh_stale_outputs(spark, data_dir, output_dir, run_date)
    record_counts = {
        name: read_write_metadata(spark, f"{output_dir}/{name}").records
        for name in completed_jobs
    }
    steps = pa.array(range(1, len(record_counts) + 1), pa.int32())
    return spark.createDataFrame(
        pa.table(
            {
                "step": steps,
                "job": list(record_counts),
                "records": list(record_counts.values()),
            }
        )
    )
