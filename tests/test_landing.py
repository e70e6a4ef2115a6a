"""Page assembly, batch landing and the landing stream on small hand-built pages.

The JSON records below are made up for the test; they only need to be
distinct text in a known order.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from matchflow.plans import jobs
from matchflow.schemas import API_PAGES, LAND_MANIFEST
from matchflow.sources import landing as LD
from matchflow.streaming import landing_stream as ST

T0 = dt.datetime(2026, 1, 1)


def page(endpoint, key, n, total, records, errors="[]"):
    return (endpoint, key, n, T0, errors, (n, total), records)


PAGES = [
    # Two pages, the first repeated exactly: records in page, then list order.
    page("fixtures", "league=1&season=2020", 1, 2, ['{"r":1}', '{"r":2}']),
    page("fixtures", "league=1&season=2020", 1, 2, ['{"r":1}', '{"r":2}']),
    page("fixtures", "league=1&season=2020", 2, 2, ['{"r":3}']),
    # An error on the last page rejects the whole request.
    page("fixtures", "league=2&season=2020", 1, 2, ['{"r":4}']),
    page("fixtures", "league=2&season=2020", 2, 2, [], errors='{"requests":"limit"}'),
    # Page 2 of 2 never arrived.
    page("fixtures", "league=3&season=2020", 1, 2, ['{"r":5}']),
    # Asked, no rows: a single page without a total.
    page("fixtures/statistics", "fixture=9", 1, None, [], errors="{}"),
]


def pages_df(spark, rows=PAGES):
    return spark.createDataFrame(rows, API_PAGES)


def test_response_pages_orders_and_rejects(spark):
    got = LD.response_pages(pages_df(spark)).orderBy("request_key", "pos").collect()
    assert [(r.request_key, r.pos, r.record) for r in got] == [
        ("league=1&season=2020", 0, '{"r":1}'),
        ("league=1&season=2020", 1, '{"r":2}'),
        ("league=1&season=2020", 2, '{"r":3}'),
    ]
    accepted = {(r.endpoint, r.request_key): r.n_records for r in LD.accepted_requests(pages_df(spark)).collect()}
    assert accepted == {("fixtures", "league=1&season=2020"): 3, ("fixtures/statistics", "fixture=9"): 0}


def test_land_new_keys_lands_once(spark):
    out = tempfile.mkdtemp(prefix="landing-")
    empty = spark.createDataFrame([], LAND_MANIFEST)
    first = {(r.endpoint, r.request_key, r.batch, r.rows) for r in LD.land_new_keys(pages_df(spark), empty, out).collect()}
    assert first == {("fixtures", "league=1&season=2020", 1, 3), ("fixtures_statistics", "fixture=9", 1, 0)}
    raw = LD.read_landed(spark, out)
    assert raw.count() == 3
    # The request's fixture id is added to records of fixture-keyed requests only.
    assert raw.filter("record like '%fixture_id%'").count() == 0
    manifest = spark.read.parquet(os.path.join(out, "manifest"))
    assert LD.land_new_keys(pages_df(spark), manifest, out).count() == 0


def test_stream_resumes_without_duplicates(spark):
    src = tempfile.mkdtemp(prefix="pages-")
    out = tempfile.mkdtemp(prefix="stream-")
    empty = spark.createDataFrame([], LAND_MANIFEST)
    split_first = page("fixtures", "league=4&season=2021", 1, 2, ['{"r":6}'])
    split_second = page("fixtures", "league=4&season=2021", 2, 2, ['{"r":7}', '{"r":8}'])
    pages_df(spark, PAGES[:3]).coalesce(1).write.mode("append").parquet(src)
    pages_df(spark, [*PAGES[3:5], split_first]).coalesce(1).write.mode("append").parquet(src)
    got = {(r.endpoint, r.request_key, r.rows) for r in ST.stream_land_pages(spark, src, empty, out).collect()}
    assert got == {("fixtures", "league=1&season=2020", 3)}
    # New pages arrive, one completing a request staged earlier; the restarted stream lands only them.
    pages_df(spark, [*PAGES[5:], split_second]).coalesce(1).write.mode("append").parquet(src)
    again = {(r.endpoint, r.request_key, r.rows) for r in ST.stream_land_pages(spark, src, empty, out).collect()}
    assert again == {
        ("fixtures", "league=1&season=2020", 3),
        ("fixtures_statistics", "fixture=9", 0),
        ("fixtures", "league=4&season=2021", 3),
    }
    landed = LD.read_landed(spark, out)
    assert landed.count() == 6
    order = [r.record for r in landed.filter("request_key = 'league=4&season=2021'").orderBy("pos").collect()]
    assert order == ['{"r":6}', '{"r":7}', '{"r":8}']


def test_small_page_files_are_landed_in_one_trigger(spark):
    """A trigger for each file would read all staged pages and the manifest once per file."""
    src = tempfile.mkdtemp(prefix="pages-")
    out = tempfile.mkdtemp(prefix="stream-")
    for row in PAGES:
        pages_df(spark, [row]).coalesce(1).write.mode("append").parquet(src)
    assert ST.stream_land_pages(spark, src, spark.createDataFrame([], LAND_MANIFEST), out).count() == 2
    assert [name for name in os.listdir(f"{out}/staged_pages") if name.startswith("_epoch=")] == ["_epoch=0"]


def test_request_field_is_added_unless_the_record_itself_has_it(spark):
    """A field of the same name inside a nested object does not count."""
    records = ['{"type":"Card","link":{"fixture_id":5}}', '{"fixture_id":7}', "{}"]
    rows = spark.createDataFrame([("fixture=9", r) for r in records], "request_key string, record string")
    got = [json.loads(r.record) for r in LD.inject_request_fields(rows).collect()]
    assert got == [{"fixture_id": 9, "type": "Card", "link": {"fixture_id": 5}}, {"fixture_id": 7}, {"fixture_id": 9}]


def tables(spark, **frames):
    """A folder of raw tables, as the jobs read it."""
    root = tempfile.mkdtemp(prefix="tables-")
    for name, df in frames.items():
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_second_run_into_a_folder_lands_nothing(spark):
    """Also when the manifest feed knows of no landing at all."""
    root = tables(spark, api_pages=pages_df(spark), land_manifest=spark.createDataFrame([], LAND_MANIFEST))
    out = tempfile.mkdtemp(prefix="landing-")
    assert jobs.land_new_keys(spark, root, out).count() == 2
    assert jobs.land_new_keys(spark, root, out).count() == 0
    assert LD.read_landed(spark, out).count() == 3


def test_ingest_plan_reports_unmatched_specs(spark, small, caplog):
    resolved = jobs.resolve_league_specs(spark, small).where("league_id IS NULL")
    missing = {r.spec_id for r in resolved.collect()}
    assert missing
    assert jobs.ingest_plan(spark, small).count() > 0
    reported = [r.message for r in caplog.records if "matches no league" in r.message]
    assert {int(m.split()[1]) for m in reported} == missing and len(reported) == len(missing)
