"""Feeds over several files, late ones included, with stops at any point."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from zonal.operators.crime import latest_report_versions
from zonal.plans import listing_queries
from zonal.sources.readers import read_table
from zonal.streaming import feeds
from zonal.streaming.upsert import StreamState


def dealt(spark, source, target, stream, order, parts=4):
    """The tables of ``source``, with ``stream`` cut by ``order`` into files; the earliest rows arrive third."""
    os.makedirs(target)
    for name in os.listdir(source):
        if name != f"{stream}.parquet":
            os.symlink(f"{source}/{name}", f"{target}/{name}")
    rows = spark.read.parquet(f"{source}/{stream}.parquet")
    folder = f"{target}/{stream}.parquet"
    rows.repartitionByRange(parts, F.col(order)).sortWithinPartitions(order).write.parquet(folder)
    files = sorted(n for n in os.listdir(folder) if n.endswith(".parquet"))
    assert len(files) == parts
    for arrival, name in zip([3, 1, 4, 2], files):
        os.utime(f"{folder}/{name}", (1_700_000_000 + arrival, 1_700_000_000 + arrival))
    return str(target)


def rows_of(df, columns=None):
    return sorted(map(str, df.select(*(columns or sorted(df.columns))).collect()))


def run_with_stops(monkeypatch, start):
    """Run a feed that stops before the second batch counts, after the third, and then not again."""
    commit, calls = StreamState.commit, []

    def stopping(self, batch_id, rewrites):
        calls.append(batch_id)
        if len(calls) == 2:
            raise RuntimeError("stopped before the commit")
        commit(self, batch_id, rewrites)
        if len(calls) == 4:
            raise RuntimeError("stopped after the commit")

    monkeypatch.setattr(StreamState, "commit", stopping)
    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            start()
    result = start()
    assert calls == [0, 1, 1, 2, 3]  # the batch that was committed before its stop is not applied again
    return result


def test_reports_in_any_order_with_stops(spark, small, tmp_path, monkeypatch):
    folder = dealt(spark, small, tmp_path / "in", "crime_reports", "updated_at")
    out = str(tmp_path / "out")
    windows = run_with_stops(monkeypatch, lambda: feeds.crime_weekly_windows(spark, folder, out))
    monkeypatch.undo()
    assert rows_of(windows) == rows_of(feeds.crime_weekly_windows(spark, small))
    latest = feeds.ReportFeed(spark, folder, out, windows=True).latest()
    want = latest_report_versions(read_table(spark, small, "crime_reports"))
    assert rows_of(latest) == rows_of(want)


def test_listings_in_any_order_with_stops(spark, small, tmp_path, monkeypatch):
    folder = dealt(spark, small, tmp_path / "in", "listings_scraped", "scraped_at")
    current = run_with_stops(monkeypatch, lambda: feeds.scrape_upsert(spark, folder, str(tmp_path / "out")))
    want = listing_queries.merge_listings(spark, small)
    assert rows_of(current, want.columns) == rows_of(want, want.columns)


def test_price_alerts_in_any_order_with_stops(spark, small, tmp_path, monkeypatch):
    folder = dealt(spark, small, tmp_path / "in", "listings_scraped", "scraped_at")
    alerts = run_with_stops(monkeypatch, lambda: feeds.scrape_price_alerts(spark, folder, str(tmp_path / "out")))
    want = listing_queries.price_change_events(spark, small)
    assert rows_of(alerts, want.columns) == rows_of(want, want.columns)


FEEDS = [
    ("crime_report_stream", "crime_reports", "updated_at"),
    ("crime_weekly_windows", "crime_reports", "updated_at"),
    ("scrape_price_alerts", "listings_scraped", "scraped_at"),
    ("scrape_upsert", "listings_scraped", "scraped_at"),
]


@pytest.mark.parametrize("name, stream, order", FEEDS, ids=[f[0] for f in FEEDS])
def test_many_files_take_few_batches(spark, small, tmp_path, name, stream, order):
    folder = dealt(spark, small, tmp_path / "in", stream, order, parts=9)
    feed = getattr(feeds, name)
    found = feed(spark, folder, str(tmp_path / "out"))
    assert StreamState(spark, str(tmp_path / "out/state"), {}).last_batch() == 2
    assert rows_of(found) == rows_of(feed(spark, small))


def test_a_batch_with_one_key_rewrites_one_bucket(spark, small, tmp_path):
    feed = feeds.ScrapeFeed(spark, small, str(tmp_path / "out"))
    rows = spark.read.parquet(f"{small}/listings_scraped.parquet")
    feed.handle(rows, 0)
    before = feed.state.manifest()["tables"]
    one = rows.limit(1).withColumn("scraped_at", F.timestamp_add("DAY", F.lit(900), "scraped_at"))
    one = spark.createDataFrame(one.withColumn("rooms", F.lit(77)).collect(), rows.schema)
    feed.handle(one, 1)
    after = feed.state.manifest()["tables"]
    for name in ("latest_scrape", "current"):
        (first, held), = before[name]["versions"].items()
        new = {v: b for v, b in after[name]["versions"].items() if v != first}
        assert [len(b) for b in new.values()] == [1]
        assert sorted(after[name]["versions"][first] + sum(new.values(), [])) == held
    found = feed.result().where(F.col("listing_id") == one.first().listing_id).collect()
    assert [r.rooms for r in found] == [77]
    assert feed.result().count() == listing_queries.merge_listings(spark, small).count()
    feed.handle(one, 1)  # a replayed batch changes nothing
    assert feed.state.manifest()["tables"] == after


def test_a_batch_of_reports_is_merged_and_placed_in_one_shuffle(spark, small, tmp_path):
    state = feeds.ReportFeed(spark, small, str(tmp_path / "out")).state
    batch = spark.read.parquet(f"{small}/crime_reports.parquet")
    merged = feeds.merge_reports(state, state.read("reports"), batch)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
