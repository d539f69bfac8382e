"""Publishing a whole refresh of the warehouse at once.

Every refresh builds its tables in a folder of its own.  Only when all are stored does one
small file name it as the current release, which storage makes visible in one step.  Readers
ask for the current release once and then read all tables from its folder, so they never see
a mix, and a refresh that fails leaves them the release before.  Earlier releases stay until
somebody deletes their folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import RunConfig
from ledgerloom.plans import pipeline
from ledgerloom.plans.erasure import remembered_customers
from ledgerloom.sources.files import scan_if_stored, table_path

_LOG = "number long, release string"


def _latest(spark: SparkSession, warehouse: str) -> tuple[int, str | None]:
    log = scan_if_stored(spark, warehouse, "published", _LOG)
    found = log and log.agg(F.max(F.struct("number", "release"))).first()[0]
    return (found["number"], found["release"]) if found else (0, None)


def publish_refresh(spark: SparkSession, raw: Mapping[str, DataFrame], warehouse: str, cfg: RunConfig,
                    scale: float = 1.0, on_layer: Callable[[str], None] | None = None) -> str:
    """Build bronze, silver and gold from ``raw`` as a new release and publish it; returns its folder.

    ``on_layer`` is called with the name of each layer once it is stored; an error raised by
    it, or by the refresh, leaves the current release as it is.
    """
    release = f"release-{uuid.uuid4().hex[:12]}"
    folder = table_path(warehouse, release)
    pipeline.refresh_layers(spark, raw, folder, cfg, scale, on_layer, remembered_customers(spark, warehouse))
    number = _latest(spark, warehouse)[0] + 1
    spark.createDataFrame([(number, release)], _LOG).coalesce(1).write.mode("append").parquet(
        table_path(warehouse, "published"))
    return folder


def open_release(spark: SparkSession, warehouse: str) -> dict[str, dict[str, DataFrame]]:
    """All tables of the current release by layer and name."""
    release = _latest(spark, warehouse)[1]
    if release is None:
        raise LookupError(f"no refresh has been published in {warehouse}")
    return pipeline.read_warehouse(spark, table_path(warehouse, release))
