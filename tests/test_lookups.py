"""Lookups and pagination equal plain filtering of the collected rows."""

from __future__ import annotations

import datetime as dt

import pytest

from voltaic.operators import features
from voltaic.plans import pages
from voltaic.plans.inputs import Inputs


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    i = Inputs(spark, sf0001)
    return i.batteries().cache(), i.stations().cache(), i.swaps().cache()


def test_find_batteries(tables):
    batteries, _, _ = tables
    rows = batteries.collect()
    station = next(r.current_station_id for r in rows if r.current_station_id)
    got = {r.battery_id for r in features.find_batteries(batteries, station_id=station, status="active").collect()}
    assert got == {r.battery_id for r in rows if r.current_station_id == station and r.status == "active"}
    one = rows[0].battery_id
    assert [r.battery_id for r in features.find_batteries(batteries, battery_id=one).collect()] == [one]


def test_find_stations(tables):
    _, stations, _ = tables
    rows = stations.collect()
    city = rows[0].city
    got = {r.station_id for r in features.find_stations(stations, city=city).collect()}
    assert got == {r.station_id for r in rows if r.city == city}


def test_find_swaps_by_station_and_range_newest_first(tables):
    _, _, swaps = tables
    rows = swaps.collect()
    station = rows[0].station_id
    start = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    got = [r.event_id for r in features.find_swaps(swaps, station_id=station, start=start, end=end, n=100).collect()]
    expected = sorted(
        (r for r in rows if r.station_id == station and start <= r.timestamp.astimezone(dt.timezone.utc) <= end),
        key=lambda r: (-r.timestamp.timestamp(), r.event_id),
    )[:100]
    assert got == [r.event_id for r in expected]
    anomalous = features.find_swaps(swaps, anomalous=True).collect()
    assert len(anomalous) == sum(1 for r in rows if r.is_anomalous)


def test_pages_cover_the_list_once_and_read_few_files(spark, tables, tmp_path):
    batteries, _, _ = tables
    ids = sorted(r.battery_id for r in batteries.collect())
    pages.publish_list(features.battery_list(batteries), "battery_id", str(tmp_path), block=10)
    size = 7
    read = [pages.read_page(spark, str(tmp_path), p, size) for p in range(1, len(ids) // size + 3)]
    rows = [r for page in read for r in page.collect()]
    assert [(r.position, r.battery_id) for r in rows] == list(enumerate(ids, 1))
    scan = read[3]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_block" in scan
    for page, page_size in ((0, 50), (1, 0), (1, 201)):
        with pytest.raises(ValueError):
            pages.read_page(spark, str(tmp_path), page, page_size)
    pages.publish_list(features.battery_list(batteries.limit(0)), "battery_id", str(tmp_path / "none"))
    assert pages.read_page(spark, str(tmp_path / "none")).count() == 0
