"""Laws between tables: reports against facts, streams against batch, history invariants."""

from pyspark.sql import functions as F

from emporium import config as C
from emporium.plans import tables
from emporium.plans.store import Warehouse, default_location
from emporium.sources import ingest
from emporium.sources.landing import LandingSources
from emporium.streaming import jobs as streams


def test_page_path_last_targets_count_sessions(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    paths = tables.ads_page_path(spark, root)
    sessions = tables.dwd_traffic_page_view_inc(spark, root).where(
        (F.col("date_id") == F.lit(C.DEFAULT_DAY).cast("date")) & F.col("session_id").isNotNull()
    ).select("session_id").distinct().count()
    ends = paths.where(F.col("target") == "null").agg(F.sum("path_count")).first()[0]
    assert ends == sessions > 0


def test_user_versions_never_overlap(spark, data_dir):
    z = tables.dim_user_zip(spark, f"{data_dir}/sf0.01")
    assert z.where(F.col("end_date") < F.col("start_date")).count() == 0
    assert z.where(F.col("end_date") == F.lit(C.OPEN_END).cast("date")).groupBy("id").count() \
        .where(F.col("count") > 1).count() == 0
    assert z.groupBy("id").count().count() == z.where(F.col("end_date") == F.lit(C.OPEN_END).cast("date")).count()


def test_user_stats_never_shrink_with_horizon(spark, data_dir):
    rows = sorted(tables.ads_user_stats(spark, f"{data_dir}/sf0.01").collect(), key=lambda r: r["recent_days"])
    for a, b in zip(rows, rows[1:]):
        assert a["new_user_count"] <= b["new_user_count"] and a["active_user_count"] <= b["active_user_count"]


def test_ingest_counts_add_up(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    feed = ingest.ingest_change_feed(spark, root)
    bad = feed.where(F.col("received") != F.col("loaded") + F.col("duplicates") + F.col("rejected")).count()
    assert bad == 0
    snaps = ingest.ingest_snapshots(spark, root)
    assert snaps.where(F.col("lines") != F.col("loaded") + F.col("rejected")).count() == 0


def test_a_day_reloaded_without_valid_rows_is_empty(spark, tmp_path):
    """One copied line and one change record, made up, of which nothing valid is left at the second load."""
    wh, day = Warehouse(spark, str(tmp_path / "warehouse")), "2026-07-01"
    for i, (line, data) in enumerate((("1\tNorth\t\t", '{"id": 1}'), ("broken", "broken"))):
        root = str(tmp_path / str(i))
        spark.sql(f"select 'base_region' src_table, date'{day}' dt, '{line}' line").write.parquet(f"{root}/shop_snapshot.parquet")
        spark.sql(f"select date'{day}' dt, '' line").write.parquet(f"{root}/cart_snapshot.parquet")
        spark.sql(f"select 'user_info' src_table, 'insert' op_type, 1L ts, 1L xid, '{data}' data, string(null) old, date'{day}' dt").write.parquet(
            f"{root}/db_changes.parquet")
        ingest.load_snapshots(wh, LandingSources(spark, root), [day])
        ingest.load_change_feed(wh, LandingSources(spark, root), [day])
        assert [wh.read("ods", t).count() for t in ("snapshot_base_region", "changes_user_info")] == [1 - i, 1 - i]


def test_streams_equal_batch(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    views = tables.dwd_traffic_page_view_inc(spark, root).count()
    assert streams.stream_window_summary(spark, root).agg(F.sum("pv_count")).first()[0] == views
    registered = tables.dwd_user_register_inc(spark, root).count()
    assert streams.stream_register_window(spark, root).agg(F.sum("register_count")).first()[0] == registered
    mirror = streams.stream_sync_dimensions(spark, root).select("id", "ts", "row_json")
    state = ingest.table_state_as_of(spark, root, "user_info", "2026-07-17").select("id", "ts", "row_json")
    assert mirror.exceptAll(state).count() == 0 and state.exceptAll(mirror).count() == 0
    # A rerun from the checkpoint changes nothing.
    assert streams.stream_window_summary(spark, root).agg(F.sum("pv_count")).first()[0] == views


def test_streams_count_records_in_any_order(spark, data_dir, tmp_path):
    """Both inputs as folders of two files, the newer days first."""
    root, mixed = f"{data_dir}/sf0.001", str(tmp_path)
    valid = {"app_log": ingest.log_accepted(), "db_changes": F.get_json_object("data", "$").isNotNull()}
    records = 0
    for table, accepted in valid.items():
        rows = spark.read.parquet(f"{root}/{table}.parquet")
        records += rows.where(accepted).distinct().count()
        for part in (F.col("dt") >= "2026-06-25", F.col("dt") < "2026-06-25"):
            rows.where(part).coalesce(1).write.mode("append").parquet(f"{mixed}/{table}.parquet")
    assert streams.stream_window_summary(spark, mixed).agg(F.sum("pv_count")).first()[0] == tables.dwd_traffic_page_view_inc(spark, root).count()
    assert streams.stream_register_window(spark, mixed).agg(F.sum("register_count")).first()[0] == tables.dwd_user_register_inc(spark, root).count()
    assert streams.stream_land_raw(spark, mixed).agg(F.sum("rows")).first()[0] == records


def test_page_view_streams_rewrite_only_days_with_new_records(spark, tmp_path, monkeypatch):
    """Four made-up page views on two days; one more of the second day, and a repeat, arrive later."""
    day = 86_400_000

    def land(*views):
        rows = ", ".join(f"({ts}L, '{mid}')" for ts, mid in views)
        spark.sql(f"""select named_struct('ar', '1', 'ba', 'b', 'ch', 'web', 'is_new', '0', 'md', 'm', 'mid', mid, 'os', 'o', 'sid', mid,
            'uid', '', 'vc', 'v1') common, named_struct('during_time', '5', 'page_id', 'home') page, ts,
            cast(null as array<string>) actions, cast(null as array<string>) displays, string(null) start, string(null) err,
            date'2026-07-01' dt from values {rows} t(ts, mid)""").coalesce(1).write.mode("append").parquet(f"{tmp_path}/app_log.parquet")

    written = []
    write = Warehouse.write_by_date
    monkeypatch.setattr(Warehouse, "write_by_date", lambda wh, df, layer, table: (
        written.append({r["dt"].day for r in df.select("dt").distinct().collect()}), write(wh, df, layer, table))[1])
    run = lambda: {(r["dt"].day, r["home_uv_count"]) for r in streams.stream_page_visitor_window(spark, str(tmp_path)).collect()}
    windows = lambda: streams.stream_window_summary(spark, str(tmp_path), seconds=7).agg(F.sum("pv_count"), F.count("stt")).first()
    land((0, "a"), (day - 1, "b"), (day, "a"), (day + 1, "a"))
    assert run() == {(1, 2), (2, 1)}
    assert tuple(windows()) == (4, 2)  # the window from 86,394 to 86,401 seconds holds the views on both sides of midnight
    land((day + 2, "c"), (day, "a"))
    assert run() == {(1, 2), (2, 2)}
    assert tuple(windows()) == (5, 2)
    assert run() == {(1, 2), (2, 2)}
    assert written == [{1, 2}, {1}, {2}, {1}, set()]


def _lines(spark, *times):
    """Made-up click-log lines, one for each time, with one displayed item."""
    return spark.sql(f"""select named_struct('ar', '1', 'ba', 'b', 'ch', 'web', 'is_new', '0', 'md', 'm', 'mid', 'd', 'os', 'o', 'sid', 's',
        'uid', '', 'vc', 'v1') common, named_struct('during_time', '5', 'page_id', 'home') page, ts, cast(null as array<string>) actions,
        array('item') displays, string(null) start, string(null) err, date'2026-07-01' dt from values {", ".join(f"({t})" for t in times)} t(ts)""")


def _changes(spark, *ids):
    """Made-up change records; one without an id is broken."""
    rows = ", ".join(f"""('{{"id": {i}}}')""" if i else "('broken')" for i in ids)
    return spark.sql(f"select 'cart_info' src_table, 'insert' op_type, 1L ts, 1L xid, data, string(null) old, date'2026-07-01' dt from values {rows} t(data)")


def test_small_files_land_in_one_batch(spark, tmp_path):
    for i in range(3):
        _lines(spark, f"{i}L", "9L").coalesce(1).write.mode("append").parquet(f"{tmp_path}/app_log.parquet")
        _changes(spark, i, 9).coalesce(1).write.mode("append").parquet(f"{tmp_path}/db_changes.parquet")
    assert {tuple(r)[::2] for r in streams.stream_land_raw(spark, str(tmp_path)).collect()} == {("log", 4), ("cart_info", 3)}
    batches = Warehouse(spark, default_location(spark, str(tmp_path))).path("streams", "raw_log")
    assert [r.batch for r in spark.read.parquet(batches).select("batch").distinct().collect()] == [0]


def test_records_land_once_over_several_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)
    for more in range(2):
        for i in range(2):
            _lines(spark, f"{i}L", "9L", "null").coalesce(1).write.mode("append").parquet(f"{tmp_path}/app_log.parquet")
            _changes(spark, 2 * more + i, 9).coalesce(1).write.mode("append").parquet(f"{tmp_path}/db_changes.parquet")
        found = {tuple(r)[::2] for r in streams.stream_land_raw(spark, str(tmp_path)).collect()}
        assert found == {("log", 3), ("cart_info", 2 + 2 * more)}
    stored = spark.read.parquet(Warehouse(spark, default_location(spark, str(tmp_path))).path("streams", "raw_log"))
    assert stored.where("not accepted").count() == 1 and stored.select("batch").distinct().count() >= 2


def test_small_files_are_split_in_one_batch(spark, tmp_path):
    for i in range(3):
        _lines(spark, f"{i}L", "9L").coalesce(1).write.mode("append").parquet(f"{tmp_path}/app_log.parquet")
        _changes(spark, i, 9).coalesce(1).write.mode("append").parquet(f"{tmp_path}/db_changes.parquet")
    found = {r.process: r.rows for r in streams.stream_split_facts(spark, str(tmp_path.resolve())).collect() if r.rows}
    assert found == {"page": 4, "display": 4, "cart_add": 3}
    batches = Warehouse(spark, default_location(spark, str(tmp_path))).path("stream_records", "split_display")
    assert [r.batch for r in spark.read.parquet(batches).select("batch").distinct().collect()] == [0]


def test_visitor_stream_keeps_only_what_it_counts(spark, tmp_path):
    root = str(tmp_path)
    _lines(spark, 1, 1, 2).write.parquet(f"{root}/app_log.parquet")
    assert [r["home_uv_count"] for r in streams.stream_page_visitor_window(spark, root).collect()] == [1]
    wh = Warehouse(spark, default_location(spark, root))
    assert set(spark.read.parquet(wh.path("stream_records", "page_visitors_by_day")).columns) == {"mid", "page_id", "batch", "dt"}


def test_window_stream_shuffles_hashes_to_drop_repeats(spark, tmp_path, monkeypatch):
    root, staged = str(tmp_path), []
    stage = Warehouse.stage
    monkeypatch.setattr(Warehouse, "stage", lambda wh, df, *names: (staged.append(df.columns), stage(wh, df, *names))[1])
    _lines(spark, 1, 1, 2).write.parquet(f"{root}/app_log.parquet")
    assert streams.stream_window_summary(spark, root).agg(F.sum("pv_count")).first()[0] == 2
    assert staged == [["row_hash"]]
