"""Publish the real-time dashboard as named, typed views for SQL-only clients."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlens.plans.blacklist import CLICK_LIMIT
from cartlens.sinks.incremental import KeyedTable
from cartlens.sinks.results import CatalogTables
from cartlens.sinks.store import LAST_HOUR_KEY, TOP_ADS_KEY_PREFIX
from cartlens.sources.deliveries import split_ad_log
from cartlens.sources.tables import read_table
from cartlens.streaming.ad_stream import AdStream
from cartlens.streaming.dashboard import CityTotals, realtime_job
from cartlens.streaming.job import StreamJob
from cartlens.streaming.replay import replay
from cartlens.workspace import make_unique_path, clone_session, run_concurrently

# Without this, Spark looks for a file sink metadata log under each view's glob path and warns that it is missing.
_VIEW_SETTINGS = {"spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"}

_EXPLODE_ENTRIES_SQL = "LATERAL VIEW posexplode(from_json(store_value, 'array<map<string, bigint>>')) AS position, entry"

_AREA_TOP3_SQL = f"""
SELECT substr(store_key, {len(TOP_ADS_KEY_PREFIX) + 1}) AS day, store_field AS area, map_keys(entry)[0] AS ads_id,
       position + 1 AS place, map_values(entry)[0] AS click_count
FROM ({{}}) {_EXPLODE_ENTRIES_SQL} WHERE startswith(store_key, '{TOP_ADS_KEY_PREFIX}')"""

_LAST_HOUR_SQL = f"""
SELECT store_field AS ads_id, map_keys(entry)[0] AS hour_minute, map_values(entry)[0] AS click_count
FROM ({{}}) {_EXPLODE_ENTRIES_SQL} WHERE store_key = '{LAST_HOUR_KEY}'"""


class PublishedDashboard(StreamJob):
    """Run the real-time job and publish its results as the views ``city_totals``, ``area_top3`` and ``last_hour``.

    Each view references committed files and is repointed to the new ones after each batch. Publishing therefore
    copies no rows, readers never see a partial batch, and the views remain queryable after the job stops.
    """

    def __init__(self, job: AdStream, database: str) -> None:
        super().__init__(job.spark, job.folder)
        self.job = job
        self.catalog = CatalogTables(
            clone_session(job.spark, _VIEW_SETTINGS), database, f"{job.folder}/database"
        )
        [totals] = (view.table for view in job.views if isinstance(view, CityTotals))
        self.views = {
            "city_totals": ("{}", totals),
            "area_top3": (_AREA_TOP3_SQL, job.store),
            "last_hour": (_LAST_HOUR_SQL, job.store),
        }
        self._published: dict[str, str] = {}
        for table in filter(KeyedTable.is_new, (totals, job.store)):
            table.upsert("empty", table.read())
        self.catalog.create_database()
        self._publish()

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return self.job.prepare(*streams)

    def process(self, batch: DataFrame, batch_id: str) -> None:
        self.job.process(batch, batch_id)
        self._publish()

    def _publish(self) -> None:
        queries = {
            name: template.format(table.as_sql())
            for name, (template, table) in self.views.items()
        }
        changed_views = queries.items() - self._published.items()
        run_concurrently(
            self.spark,
            *(
                partial(self.catalog.define_view, name, query)
                for name, query in changed_views
            ),
        )
        self._published = queries


def realtime_dashboard_publish(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    limit: int = CLICK_LIMIT,
) -> DataFrame:
    """Replay the stored ad log through the real-time job, then read its published views from the catalog.

    If ``database`` is omitted, a unique one is created so that the run can't overwrite a running job's views.
    """
    folder = make_unique_path(spark, "dashboard")
    database = database or folder.rpartition("/")[2].replace("-", "_")
    job = PublishedDashboard(
        realtime_job(spark, folder, limit, start_from=source), database
    )
    replay(job, split_ad_log(read_table(spark, source, "ads_log")))
    reports = (
        spark.table(f"{database}.{name}").withColumn("report", lit(name))
        for name in job.views
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), reports
    ).select(
        "report", "day", "area", "city", "ads_id", "hour_minute", "place", "click_count"
    )
