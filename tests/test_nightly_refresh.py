"""The nightly job, run night by night, against the same figures computed from the whole log at once."""

import os

from pyspark.sql import functions as F

from trailmetrics.operators.event_parts import live_parts
from trailmetrics.plans import web
from trailmetrics.sources.sinks import read_snapshot

from .conftest import data_root


def rows_of(df, columns) -> list:
    return sorted(map(str, df.select(*columns).collect()))


def test_nights_add_up_to_the_whole_log(spark):
    tables_dir = os.path.join(data_root(), "sf0.001")
    folders = [r[0] for r in web._raw(spark, tables_dir).select("log_date").distinct().sort(F.desc("log_date")).limit(3).collect()]
    for day in [folders[2], folders[1], folders[0], folders[0]]:
        stats = web.web_kpi_daily_refresh(spark, tables_dir, day)
    assert all(len(parts) == 1 for parts in live_parts(spark, web.nightly_table(spark, tables_dir, "events")).values())
    jobs = {"new_users": web.new_users, "new_members_by_browser": web.new_members_by_browser, "hourly_sessions": web.hourly_sessions,
            "location_stats": web.location_stats, "inbound_bounces": web.inbound_bounces}
    for name, job in jobs.items():
        whole = job(spark, tables_dir)
        assert rows_of(spark.read.schema(whole.schema).parquet(web.nightly_table(spark, tables_dir, name)), whole.columns) == rows_of(whole, whole.columns)
    columns = [c for c in stats.columns if c != "created"]
    assert rows_of(stats, columns) == rows_of(web.upsert_kpi_stats(spark, tables_dir), columns)
    registry = read_snapshot(spark, web.nightly_table(spark, tables_dir, "member_registry"))
    assert registry.count() == registry.select("member_id").distinct().count() >= web._registry(spark, tables_dir).count()
