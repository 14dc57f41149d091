"""Hand-computed cases for masking, benefit rules, exact ratios and per-group numbering."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from emporium.functions import masking, rules
from emporium.operators import keyed
from emporium.operators.keyed import first_per_key, last_per_key
from emporium.operators.reports import ratio_half_up
from emporium.operators.sequence import number_within_groups
from emporium.plans.store import Warehouse
from emporium.sources.landing import parse_changes


def test_masking_valid_and_invalid_values(spark):
    # Made-up names, phone numbers and addresses for the test.
    rows = [("Ada", "13800000000", "ada@example.com"), ("Bo", "12000000000", "a.b@example.com"),
            (None, None, None), ("Éva", "1380000000", "x y@example.com"), ("Zed", "13800000000\n", "UP@EX.COM"),
            ("K", "19912345678", "+k@example.com")]
    df = spark.createDataFrame(rows, "name string, phone string, email string")
    out = df.select(masking.mask_name(F.col("name")).alias("n"), masking.mask_phone(F.col("phone")).alias("p"),
                    masking.mask_email(F.col("email")).alias("e")).collect()
    assert [tuple(r) for r in out] == [
        ("A*", "138*", "*@example.com"), ("B*", None, None), (None, None, None), ("É*", None, None),
        ("Z*", None, "*@EX.COM"), ("K*", "199*", None)]


def test_benefit_rules_print_two_decimals(spark):
    rows = [("3201", "80", None, "15", None), ("3202", None, "2", None, "9"), ("3203", None, None, "8.5", None),
            ("3201", None, None, "15", None), ("9999", "1", "1", "1", "1")]
    df = spark.createDataFrame(rows, "t string, ca string, cn string, ba string, bd string")
    cols = [F.col(c).cast("decimal(16,2)") for c in ("ca",)] + [F.col("cn").cast("bigint")] + \
           [F.col(c).cast("decimal(16,2)") for c in ("ba", "bd")]
    out = [r[0] for r in df.select(rules.coupon_rule(F.col("t"), *cols)).collect()]
    assert out == ["满80.00元减15.00元", "满2件打9.00折", "减8.50元", None, None]
    act = df.select(rules.activity_rule(F.lit("3103"), *cols)).collect()
    assert act[1][0] == "打9.00折"


def test_ratio_half_up_is_exact(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5), (3, 0), (5, 10), (1, 400)], "n long, d long")
    out = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"))).collect()]
    assert out == [Decimal("0.13"), Decimal("0.33"), Decimal("0.67"), Decimal("0.00"), None, Decimal("0.50"),
                   Decimal("0.00")]
    pct = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 100)).collect()]
    assert pct[1] == Decimal("33.33") and pct[6] == Decimal("0.25")


def test_first_and_last_per_key_break_ties_and_keep_null_lowest(spark):
    rows = [("a", 2, None, "x"), ("a", 1, 5, "y"), ("a", 1, None, "z"), ("b", 7, 1, "w"), (None, 3, 3, "n")]
    df = spark.createDataFrame(rows, "k string, ts long, xid long, v string")
    first = {r["k"]: r["v"] for r in first_per_key(df, ["k"], ["ts", "xid"]).collect()}
    last = {r["k"]: r["v"] for r in last_per_key(df, ["k"], ["ts", "xid"]).collect()}
    assert first == {"a": "z", "b": "w", None: "n"}
    assert last == {"a": "x", "b": "w", None: "n"}


def test_number_within_groups_matches_a_window_across_bucket_edges(spark):
    base = dt.datetime(2026, 7, 15, 10, 0, 0)
    rows = []
    for i in range(40):
        # A hot session with views in the same second, ties on time, and gaps of several seconds.
        rows.append(("hot", base + dt.timedelta(milliseconds=350 * i), f"p{i % 3}"))
    rows += [("one", base, "home"), ("two", base, "cart"), ("two", base, "home")]
    df = spark.createDataFrame(rows, "s string, t timestamp, page string")
    got = sorted(tuple(r) for r in number_within_groups(df, "s", ["t", "page"], "page")
                 .select("s", "t", "page", "k", "next_value").collect())
    expected = []
    for s in {r[0] for r in rows}:
        seq = sorted([r for r in rows if r[0] == s], key=lambda r: (r[1], r[2]))
        for i, r in enumerate(seq):
            expected.append((s, r[1], r[2], i + 1, seq[i + 1][2] if i + 1 < len(seq) else None))
    assert got == sorted(expected)


def test_each_row_once(spark, tmp_path, monkeypatch):
    """NULL equals NULL, also inside arrays; with and without rows that are known, and with more repeats than may be sent around."""
    rows = spark.sql("select * from values (1, array('a', null)), (1, array('a', null)), (null, null), (null, null), (2, array()), (3, null) t(a, b)")
    known = rows.where("a = 3 or a is null").distinct()
    stage = lambda df: Warehouse(spark, str(tmp_path)).stage(df, "few")
    for most in (keyed.MOST_REPEATED, 0):
        monkeypatch.setattr(keyed, "MOST_REPEATED", most)
        assert sorted(map(str, keyed.each_once(rows, stage).collect())) == sorted(map(str, rows.distinct().collect()))
        assert {r.a for r in keyed.each_once(rows, stage, known).collect()} == {1, 2}
        assert keyed.each_once(rows, stage, known).count() == 2


def test_each_row_once_by_few_columns(spark, tmp_path):
    """Rows that agree in the hashed columns alone stay apart, and the other columns are not read to find repeats."""
    rows = spark.sql("select * from values (1, array('a')), (1, array('a')), (1, array('b')), (null, null), (null, null), (2, array('a')) t(a, b)")
    rows.write.parquet(f"{tmp_path}/rows")
    rows, plans = spark.read.parquet(f"{tmp_path}/rows"), []

    def stage(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return Warehouse(spark, str(tmp_path)).stage(df, "few")

    assert sorted(map(str, keyed.each_once(rows, stage, by=["a"]).collect())) == sorted(map(str, rows.distinct().collect()))
    assert "ReadSchema: struct<a:int>" in plans[0]


def test_payload_is_parsed_once(spark):
    """However many fields are taken out of it; made-up record with a quoted and a bare number, and a bad one."""
    record = ("order_info", "insert", 1, 1, '{"id": 7, "user_id": "x", "total_amount": "12.50"}', None, dt.date(2026, 7, 1))
    feed = spark.createDataFrame([record], "src_table string, op_type string, ts long, xid long, data string, old string, dt date")
    changes = parse_changes(feed, "order_info")
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 2  # data and old
    data = changes.first().data
    assert (data.id, data.user_id, data.total_amount, data.order_status) == (7, None, Decimal("12.50"), None)
