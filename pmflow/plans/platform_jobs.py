"""Whole runs of the platform: collect pages into the topic and bronze, rebuild every output, publish gold.

Outputs have fixed addresses below one folder, so that the next run replaces
them and readers find them again.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmflow.functions import schemas
from pmflow.functions.columns import WINDOW_MEAN_RANGE, in_range
from pmflow.operators import exports as X
from pmflow.operators import ingest, refine, windows
from pmflow.plans import common as C
from pmflow.plans import export_jobs, serving_jobs, stream_jobs
from pmflow.plans.arrival_jobs import without_withdrawn
from pmflow.sources import serving_store as store
from pmflow.sources import topic_table
from pmflow.sources.storage import fixed_dir, work_dir
from pmflow.sources.tables import read_table
from pmflow.streaming import jobs as S

log = logging.getLogger(__name__)


def platform_rebuild(spark: SparkSession, root: str, out: str | None = None, as_of: dt.date | str | None = None) -> DataFrame:
    """Refresh every output from the topic records; one row per output with the rows it has now.

    Below ``out``: the layers ``bronze``, ``silver`` and ``gold``, the ``serving``
    table, its ``views`` and the ``exports``. Bronze goes on from its checkpoint, and
    everything else is replaced, without the sensors that were withdrawn there. Views come before exports, and an error in
    either stops the run there. By default ``out`` is a folder that belongs to
    ``root`` for as long as the session lasts; on a cluster, name one.
    """
    C.prepare(spark)
    out = out or fixed_dir(spark, "platform", root)
    bronze = stream_jobs.ingest_topic_files(spark, stream_jobs.table_glob(root, C.TOPIC), f"{out}/bronze", f"{out}/bronze-checkpoint")
    silver = C.write_read_layer(refine.silver(without_withdrawn(bronze, out)), f"{out}/silver", schemas.BRONZE_FIELDS)
    gold = C.write_read_layer(windows.gold_windows(silver), f"{out}/gold", schemas.GOLD_FIELDS)
    table = store.table_name(out)
    serving_jobs.load_serving_table(spark, gold, table, f"{out}/serving")
    serving = store.read_serving(spark, table)
    views = serving_jobs.refresh_views(spark, serving, f"{out}/views", as_of).collect()
    exports = export_jobs.write_dashboard_exports(spark, silver, gold, f"{out}/exports").collect()
    snapshot = C.write_read_export(X.snapshot(gold).select(*schemas.GOLD_FIELDS), f"{out}/exports/snapshot", "snapshot")
    rows = [("layer", "bronze", bronze.count()), ("layer", "silver", silver.count()), ("layer", "gold", gold.count())]
    rows += [("table", "serving", serving.count())]
    rows += [("view", r["view"], r["rows"]) for r in views] + [("export", r["export"], r["rows"]) for r in exports]
    return spark.createDataFrame([*rows, ("export", "snapshot", snapshot.count())], "kind string, name string, rows long")


def follow_topic_table(spark: SparkSession, topic: str, out: str, checkpoint: str, starting: str = "latest") -> DataFrame:
    """Stream the unread records of a topic kept as a table into bronze at ``out``, and return that layer.

    ``starting`` counts on the first start alone; later runs go on from the
    checkpoint. The job fails if unread records have left the topic.
    """
    C.prepare(spark)
    reader = f"{checkpoint}-read"
    unread = C.stored(topic_table.unread_batches(spark, topic, reader, starting), "unread-batches")
    records = topic_table.without_skipped(topic_table.read_published(spark, topic, stream=True), reader)
    S.run_to_end(S.append_bronze(S.bronze_rows(records), out, checkpoint))
    topic_table.mark_read(unread, reader)
    return stream_jobs.read_bronze(spark, out)


def collected_records(
    spark: SparkSession, root: str, start: dt.datetime | str | None = None, end: dt.datetime | str | None = None
) -> DataFrame:
    """The wire records of all landed pages: live ones of every pollutant, and the backfill's."""
    C.prepare(spark)
    live = read_table(spark, root, C.LATEST_PAGES).unionByName(read_table(spark, root, C.POLLUTANT_PAGES))
    history = [read_table(spark, root, name) for name in (C.MEASUREMENT_PAGES, C.SENSOR_PAGES, C.LOCATION_PAGES)]
    return ingest.merge_feeds(ingest.normalize_latest(live), ingest.normalize_backfill(*history, start, end))


def collect_to_bronze(
    spark: SparkSession, root: str, start: dt.datetime | str | None = None, end: dt.datetime | str | None = None
) -> DataFrame:
    """Publish the records of all landed pages to a topic, and stream that topic into bronze."""
    out = work_dir(spark, "collected")
    topic_table.publish_records(collected_records(spark, root, start, end), f"{out}/topic")
    return follow_topic_table(spark, f"{out}/topic", f"{out}/bronze", f"{out}/checkpoint", starting="earliest")


def gold_checks(bronze: DataFrame, gold: DataFrame, max_share: float) -> DataFrame:
    """Every check of a gold layer and the readings it was built from: ``rows`` checked, ``failed``, and whether it ``passed``.

    A check passes with at most ``max_share`` of its rows failed; that of repeated
    keys with none.
    """
    reasons = [r for r in refine.REJECT_REASONS if r != "superseded"]
    reason = bronze.select(refine.reject_reason().alias("reason"))
    readings = reason.agg(F.count("*").alias("rows"), *[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
    keys = gold.groupBy("location_id", "window_start").agg(
        F.count("*").alias("n"), F.count_if(~in_range("pm25_avg", WINDOW_MEAN_RANGE)).alias("implausible")
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    layer = keys.agg(
        total("n").alias("rows"),
        total(F.when(F.col("location_id").isNull(), F.col("n"))).alias("null_location"),
        total("implausible").alias("implausible_mean"),
        total(F.when(F.col("n") > 1, F.col("n"))).alias("duplicate_key"),
    )

    def unpivoted(counts: DataFrame) -> DataFrame:
        return counts.unpivot("rows", [c for c in counts.columns if c != "rows"], "check_name", "failed")

    allowed = F.when(F.col("check_name") == "duplicate_key", 0).otherwise(F.col("rows") * max_share)
    checks = unpivoted(readings).unionByName(unpivoted(layer))
    return checks.select("check_name", "rows", "failed", (F.col("failed") <= allowed).alias("passed"))


def gold_audited_publish(spark: SparkSession, root: str, view: str | None = None, max_share: float = 0.05) -> DataFrame:
    """Build gold apart from the one in use, check it, and switch to it only if every check passed.

    Readers use the catalog view ``view``. Publishing replaces its definition in
    one step, so they see the old layer or the new one. The result has one row
    per check, and ``published`` says in each whether the new layer is in use.
    An empty layer is never published.
    """
    view = view or store.table_name(root, "gold")
    bronze = C.bronze(spark, root)
    path = work_dir(spark, "gold-candidate")
    gold = C.write_read_layer(windows.gold_windows(refine.silver(bronze)), path, schemas.GOLD_FIELDS)
    checks = gold_checks(bronze, gold, max_share).collect()
    published = all(r["passed"] for r in checks) and not gold.isEmpty()
    if published:
        columns = ", ".join(f"cast({f.name} as {f.dataType.simpleString()}) as {f.name}" for f in gold.schema)
        spark.sql(f"create or replace view {view} as select {columns} from parquet.`{path}`")
    else:
        log.warning("gold was not published; failed checks: %s", ", ".join(r["check_name"] for r in checks if not r["passed"]) or "none, it is empty")
    rows = [(*r, published) for r in checks]
    return spark.createDataFrame(rows, "check_name string, rows long, failed long, passed boolean, published boolean")
