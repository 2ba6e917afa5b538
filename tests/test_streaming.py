"""Streaming jobs resume after a stop without losing or double counting readings."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from oracle import compare, duck
from rankwise.plans.sql import reference_sql
from rankwise.streaming import common
from rankwise.streaming.common import latest_version, read_batches, run_until_caught_up
from rankwise.streaming import readings_stream as RS


def split_table(src_folder: str, table: str, landing: str, parts: int, start: int, stop: int) -> None:
    """Copy chunks [start, stop) of a table into the landing folder, one file per chunk,
    repeating the last rows of each chunk at the start of the next (reloaded copies)."""
    t = pq.read_table(os.path.join(src_folder, f"{table}.parquet"))
    n = t.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(start, stop):
        lo = max(bounds[i] - 5, 0)
        pq.write_table(t.slice(lo, bounds[i + 1] - lo), os.path.join(landing, f"{table}-{i:03d}.parquet"))


def test_median_stream_restarts(spark, sf0001):
    landing = tempfile.mkdtemp(prefix="rankwise-landing-")
    out = tempfile.mkdtemp(prefix="rankwise-out-")
    ck = os.path.join(out, "checkpoint")
    split_table(sf0001, "readings", landing, 4, 0, 2)
    run_until_caught_up(RS.start_median_by_series(spark, landing, f"{out}/m", ck, max_files=1))
    split_table(sf0001, "readings", landing, 4, 2, 4)
    run_until_caught_up(RS.start_median_by_series(spark, landing, f"{out}/m", ck, max_files=1))
    got = latest_version(spark, f"{out}/m/result", RS.MEDIAN_SCHEMA).collect()
    expected = duck(sf0001).execute(reference_sql()["stream_median_by_series"]).fetchall()
    assert compare(got, expected) == []


def test_histogram_stream_restarts(spark, sf0001):
    landing = tempfile.mkdtemp(prefix="rankwise-landing-")
    out = tempfile.mkdtemp(prefix="rankwise-out-")
    ck = os.path.join(out, "checkpoint")
    split_table(sf0001, "readings", landing, 3, 0, 1)
    run_until_caught_up(RS.start_histogram_fixed_width(spark, landing, f"{out}/h", ck))
    split_table(sf0001, "readings", landing, 3, 1, 3)
    run_until_caught_up(RS.start_histogram_fixed_width(spark, landing, f"{out}/h", ck, max_files=1))
    got = latest_version(spark, f"{out}/h", RS.HISTOGRAM_SCHEMA).collect()
    expected = duck(sf0001).execute(reference_sql()["stream_histogram_fixed_width"]).fetchall()
    assert compare(got, expected) == []


def test_gram_stream_restarts_on_dirty_rows(spark, odd):
    from rankwise.streaming import matrix_stream as MS

    landing = tempfile.mkdtemp(prefix="rankwise-landing-")
    out = tempfile.mkdtemp(prefix="rankwise-out-")
    ck = os.path.join(out, "checkpoint")
    split_table(odd, "matrix_rows", landing, 3, 0, 1)
    run_until_caught_up(MS.start_gram_by_matrix(spark, landing, f"{out}/g", ck))
    split_table(odd, "matrix_rows", landing, 3, 1, 3)
    run_until_caught_up(MS.start_gram_by_matrix(spark, landing, f"{out}/g", ck, max_files=1))
    got = MS.gram_from_state(latest_version(spark, f"{out}/g", MS.STATE_SCHEMA)).collect()
    expected = duck(odd).execute(reference_sql()["stream_gram_by_matrix"]).fetchall()
    assert compare(got, expected) == []


def test_hourly_median_drops_only_late_readings(spark, sf0001):
    import pyarrow.compute as pc

    landing = tempfile.mkdtemp(prefix="rankwise-landing-")
    out = tempfile.mkdtemp(prefix="rankwise-out-")
    t = pq.read_table(os.path.join(sf0001, "readings.parquet"))
    t = t.take(pc.sort_indices(t, sort_keys=[("arrived_at", "ascending")]))
    n = t.num_rows
    for i in range(4):
        pq.write_table(t.slice(n * i // 4, n * (i + 1) // 4 - n * i // 4), os.path.join(landing, f"readings-{i:03d}.parquet"))
    ck = tempfile.mkdtemp(prefix="rankwise-ck-")
    run_until_caught_up(RS.start_hourly_median_late(spark, landing, out, ck, max_files=1))
    got = read_batches(spark, out, RS.HOURLY_SCHEMA).collect()
    assert got
    exact = {
        (s, h.replace(tzinfo=None)): (cnt, med)
        for s, h, cnt, med in duck(sf0001).execute(
            "SELECT series, date_trunc('hour', taken_at AT TIME ZONE 'UTC') AS h, count(*), median(value) "
            "FROM (SELECT DISTINCT reading_id, series, value, taken_at FROM readings) "
            "WHERE series IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    }
    keys = [(r["series"], r["hour"]) for r in got]
    assert len(keys) == len(set(keys))
    complete = 0
    for r in got:
        cnt, med = exact[(r["series"], r["hour"].replace(tzinfo=None))]
        assert r["n"] <= cnt
        if r["n"] == cnt:
            complete += 1
            assert r["median"] == med or abs(r["median"] - med) <= 1e-12 * abs(med)
    assert complete > 0


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    spark.range(50).repartition(3).write.parquet(f"{tmp_path}/land/readings.parquet")
    query = (common.table_stream(spark, f"{tmp_path}/land", "readings").writeStream.trigger(availableNow=True)
             .option("checkpointLocation", f"{tmp_path}/state").format("parquet").start(f"{tmp_path}/out"))
    common.run_until_caught_up(query)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 50


def test_an_empty_version_replaces_an_older_one(spark, tmp_path):
    common.write_version(spark.range(3), f"{tmp_path}/result", 1)
    common.write_version(spark.range(0), f"{tmp_path}/result", 2)
    assert common.latest_version(spark, f"{tmp_path}/result", "id BIGINT").count() == 0
    assert common.latest_version(spark, f"{tmp_path}/result", "id BIGINT", before=2).count() == 3


def test_a_reading_is_looked_up_once(spark, sf0001, tmp_path):
    query = RS.start_median_by_series(spark, sf0001, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    run_until_caught_up(query)
    readings = pq.read_table(os.path.join(sf0001, "readings.parquet")).num_rows
    lookups = [o["customMetrics"]["rocksdbGetCount"] for p in query.recentProgress for o in p["stateOperators"] if o["operatorName"] == "dedupe"]
    assert 0 < sum(lookups) <= readings


def test_state_settings_are_put_back(spark):
    before = {name: spark.conf.get(name, None) for name in common.STATE_SETTINGS}
    with common.rocksdb_state(spark):
        assert {name: spark.conf.get(name) for name in common.STATE_SETTINGS} == common.STATE_SETTINGS
    assert {name: spark.conf.get(name, None) for name in common.STATE_SETTINGS} == before
