"""Dataset replacement and SQL jobs: failures leave the old data readable."""

import os

import pytest
from pyspark.sql import functions as F

from basketry.operators.safe_write import _siblings, dataset_paths, read_dataset, replace_dataset, replace_partitions
from basketry.plans.jobs import etl_job, run_sql_job, transform_load_job


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            with open(os.path.join(root, n), "rb") as fh:
                out[os.path.relpath(os.path.join(root, n), path)] = fh.read()
    return out


def test_failed_job_keeps_old_output(spark, tmp_path):
    dest = str(tmp_path / "dest")
    replace_dataset(spark.range(5), dest)
    bad = spark.range(5).select(
        F.when(F.col("id") >= 3, F.raise_error(F.lit("failing on purpose"))).otherwise(F.col("id")).alias("id")
    )
    with pytest.raises(Exception):
        replace_dataset(bad, dest)
    assert sorted(r[0] for r in read_dataset(spark, dest).collect()) == [0, 1, 2, 3, 4]


def test_job_can_replace_its_own_source(spark, tmp_path):
    dest = str(tmp_path / "t")
    replace_dataset(spark.range(4), dest)
    run_sql_job(spark, "select id * 10 as id from {}", dest, read_dataset(spark, dest))
    assert sorted(r[0] for r in read_dataset(spark, dest).collect()) == [0, 10, 20, 30]


def test_a_table_is_read_by_its_path_after_replacing_itself(spark, tmp_path):
    path = str(tmp_path / "orders")
    spark.range(4).write.parquet(path)
    for _ in range(2):
        etl_job(spark, path, path, "select id * 10 as id from {}")
    assert sorted(r[0] for r in spark.read.parquet(path).collect()) == [0, 100, 200, 300]
    assert spark.sql(f"select sum(id) from parquet.`{path}`").first()[0] == 600
    copied = transform_load_job(spark, str(tmp_path / "copy"), f"select max(id) as top from parquet.`{path}`")
    assert copied.first()[0] == 300


def test_a_stop_while_folders_are_swapped(spark, tmp_path):
    path = tmp_path / "orders"
    replace_dataset(spark.range(3), str(path))
    new, old = (tmp_path / os.path.basename(p) for p in _siblings(str(path), "1"))
    spark.range(5).write.parquet(str(new))
    assert spark.read.parquet(str(path)).count() == 3  # written, but not swapped yet
    path.rename(old)
    assert etl_job(spark, str(path), str(path), "select id from {}").count() == 5
    assert spark.read.parquet(str(old)).count() == 3


def test_invalid_sql_fails_before_destination_changes(spark, tmp_path):
    dest = str(tmp_path / "t")
    replace_dataset(spark.range(3), dest)
    before = _files(dest)
    with pytest.raises(Exception):
        run_sql_job(spark, "select no_such_column from {}", dest, spark.range(3))
    assert _files(dest) == before


def test_braces_and_parallel_sources_stay_apart(spark, tmp_path):
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    run_sql_job(spark, "select id, '{{x}}' as lit from {}", a, spark.range(2))
    run_sql_job(spark, "select id from {}", b, spark.range(5, 7))
    assert [tuple(r) for r in read_dataset(spark, a).orderBy("id").collect()] == [(0, "{x}"), (1, "{x}")]
    assert sorted(r[0] for r in read_dataset(spark, b).collect()) == [5, 6]


def test_replace_partition_leaves_other_partitions_untouched(spark, tmp_path):
    dest = str(tmp_path / "p")
    df = spark.createDataFrame([("IT", 1), ("SK", 2), ("CZ", 3)], "country string, v int")
    replace_dataset(df, dest, "country")
    before, others = _files(dest), dataset_paths(spark, dest, ["IT", "CZ"])
    replace_partitions(spark.createDataFrame([("SK", 20), ("SK", 21)], "country string, v int"), dest, "country")
    assert before.items() <= _files(dest).items() and dataset_paths(spark, dest, ["IT", "CZ"]) == others
    got = sorted(tuple(r) for r in read_dataset(spark, dest).select("country", "v").collect())
    assert got == [("CZ", 3), ("IT", 1), ("SK", 20), ("SK", 21)]


def test_a_stop_at_any_step_leaves_a_whole_table(spark, tmp_path, monkeypatch):
    from basketry.operators import safe_write

    dest = str(tmp_path / "t")

    def rows(df):
        return sorted(tuple(r) for r in df.select("k", "v").collect())

    old = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "k int, v int")
    new = spark.createDataFrame([(1, 10), (2, 20)], "k int, v int")
    replace_dataset(old, dest, "k")
    earlier = read_dataset(spark, dest)
    for step in ("_write", "_switch"):
        with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
            stopped.setattr(safe_write, step, lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
            replace_partitions(new, dest, "k", [3])
        assert rows(read_dataset(spark, dest)) == rows(old)
    # a version file whose writer stopped part-way is passed over
    (tmp_path / "t" / "_versions" / "000000000007").write_text('{"schema": ')
    assert rows(read_dataset(spark, dest)) == rows(old)
    replace_partitions(new, dest, "k", [3])
    assert rows(read_dataset(spark, dest)) == [(1, 10), (2, 20)]
    assert rows(earlier) == rows(old)


def test_two_writers_do_not_overwrite_each_other(spark, tmp_path, monkeypatch):
    from basketry.operators import safe_write

    dest, write = str(tmp_path / "t"), safe_write._write
    replace_dataset(spark.range(3), dest)

    def slow_write(df, location, partition_by):
        with monkeypatch.context() as other:
            other.setattr(safe_write, "_write", write)
            replace_dataset(spark.range(5), dest)
        return write(df, location, partition_by)

    with monkeypatch.context() as slow:
        slow.setattr(safe_write, "_write", slow_write)
        with pytest.raises(RuntimeError, match="changed by another job"):
            replace_dataset(spark.range(9), dest)
    assert read_dataset(spark, dest).count() == 5


def test_freshness_limits(spark, tmp_path):
    import datetime as dt

    from basketry.plans.storage_audit import dataset_freshness

    utc = dt.timezone.utc
    # made-up dataset specs and storage listing
    specs = spark.createDataFrame(
        [("at_limit", "c", "a", 12.0, "parquet", None), ("too_old", "c", "b", 12.0, "parquet", None),
         ("empty", "c", "e", 1.0, "parquet", None), ("no_limit", "c", "b", None, "parquet", None)],
        "dataset string, container string, folder string, max_age_hours double, file_format string, required_columns array<string>",
    )
    listing = spark.createDataFrame(
        [("c", "a/x/part-0.parquet", 10, dt.datetime(2024, 1, 1, 0, 0, tzinfo=utc)),
         ("c", "b/part-0.parquet", 10, dt.datetime(2023, 12, 31, 23, 0, tzinfo=utc)),
         ("c", "e/", 0, dt.datetime(2024, 1, 1, 11, 0, tzinfo=utc))],
        "container string, name string, size_bytes bigint, last_modified timestamp",
    )
    specs.write.parquet(str(tmp_path / "dataset_specs.parquet"))
    listing.write.parquet(str(tmp_path / "blob_listing.parquet"))
    got = {r["dataset"]: (r["age_hours"], r["is_stale"]) for r in dataset_freshness(spark, str(tmp_path)).collect()}
    assert got == {"at_limit": (12.0, False), "too_old": (13.0, True), "empty": (None, True), "no_limit": (13.0, False)}


def test_late_arrival_boundary(spark, tmp_path):
    import datetime as dt

    from basketry.plans.order_lines import late_arrival_report
    from basketry.schemas import ORDER_LINE_COLUMNS, ORDER_LINES_SCHEMA

    created = dt.datetime(2023, 3, 1, 8, 0)
    rows = []
    # made-up lines loaded exactly 7 days, 7 days and a second, and never timed after the order
    for i, (c, loaded) in enumerate(
        [(created, created + dt.timedelta(days=7)), (created, created + dt.timedelta(days=7, seconds=1)), (None, created)]
    ):
        r = dict.fromkeys(ORDER_LINE_COLUMNS)
        r.update(item_id=i, order_id=i, market="IT", created_at=c, updated_at=created, loaded_at=loaded,
                 increment_id=str(i), state="new", status="new", sku="S", qty_ordered=1.0, row_total=1.0)
        rows.append(tuple(r[k] for k in ORDER_LINE_COLUMNS))
    spark.createDataFrame(rows, ORDER_LINES_SCHEMA).write.parquet(str(tmp_path / "order_lines.parquet"))
    got = {str(r["load_date"]): (r["n_rows"], r["n_late"], r["max_delay_days"]) for r in late_arrival_report(spark, str(tmp_path)).collect()}
    assert got["2023-03-08"] == (2, 1, 7 + 1 / 86400)
    assert got["2023-03-01"] == (1, 0, None)


def test_resent_files_tie_break_on_path(spark, tmp_path):
    import datetime as dt

    from basketry.plans.storage_audit import resent_export_files

    t = dt.datetime(2023, 5, 1, 2, 0, tzinfo=dt.timezone.utc)
    # made-up export files: three copies of one content, two of them sent at the same time
    rows = [("raw/it/orders/b.csv", "raw/it/orders", "IT", t, "h\n1"),
            ("raw/it/orders/a.csv", "raw/it/orders", "IT", t, "h\n1"),
            ("raw/it/orders/c.csv", "raw/it/orders", "IT", t + dt.timedelta(hours=1), "h\n1"),
            ("raw/it/orders/d.csv", "raw/it/orders", "IT", t, "h\r\n1")]
    spark.createDataFrame(rows, "file_path string, prefix string, market string, modified_at timestamp, content string").write.parquet(
        str(tmp_path / "order_exports.parquet")
    )
    got = sorted(tuple(r) for r in resent_export_files(spark, str(tmp_path)).collect())
    assert got == [("raw/it/orders/b.csv", "raw/it/orders/a.csv", 3), ("raw/it/orders/c.csv", "raw/it/orders/a.csv", 3)]


def test_coupon_normalisation_and_junk(spark, tmp_path):
    import datetime as dt

    from basketry.plans.order_reports import coupon_usage_summary
    from basketry.schemas import ORDER_LINE_COLUMNS, ORDER_LINES_SCHEMA

    t = dt.datetime(2023, 2, 1, 9, 0)
    # made-up orders: case and space variants of one coupon, an empty code and two placeholder labels
    coupons = ["save10", " SAVE10 ", "Save10", "   ", "Default Stock 1", "shipping assignments", None]
    rows = []
    for i, code in enumerate(coupons):
        r = dict.fromkeys(ORDER_LINE_COLUMNS)
        r.update(item_id=i, order_id=i, market="PL", created_at=t, updated_at=t, loaded_at=t, increment_id=str(i),
                 customer_email=f"c{i % 2}@example.invalid", coupon_code=code, total_paid=10.0, state="new",
                 status="new", sku="S", qty_ordered=1.0, row_total=10.0)
        rows.append(tuple(r[k] for k in ORDER_LINE_COLUMNS))
    spark.createDataFrame(rows, ORDER_LINES_SCHEMA).write.parquet(str(tmp_path / "order_lines.parquet"))
    got = [tuple(r) for r in coupon_usage_summary(spark, str(tmp_path)).collect()]
    assert got == [("PL", "SAVE10", 3, 2, 30.0)]


def test_weekday_numbering(spark, tmp_path):
    import datetime as dt

    from basketry.plans.order_reports import hourly_order_profile
    from basketry.schemas import ORDER_LINE_COLUMNS, ORDER_LINES_SCHEMA

    # made-up orders on Monday 2023-01-02 at 00:30 and Sunday 2023-01-08 at 23:59
    times = [dt.datetime(2023, 1, 2, 0, 30), dt.datetime(2023, 1, 8, 23, 59)]
    rows = []
    for i, t in enumerate(times):
        r = dict.fromkeys(ORDER_LINE_COLUMNS)
        r.update(item_id=i, order_id=i, market="CZ", created_at=t, updated_at=t, loaded_at=t, increment_id=str(i),
                 state="new", status="new", sku="S", qty_ordered=1.0, row_total=1.0)
        rows.append(tuple(r[k] for k in ORDER_LINE_COLUMNS))
    spark.createDataFrame(rows, ORDER_LINES_SCHEMA).write.parquet(str(tmp_path / "order_lines.parquet"))
    got = sorted(tuple(r) for r in hourly_order_profile(spark, str(tmp_path)).collect())
    assert got == [("CZ", 1, 0, 1), ("CZ", 7, 23, 1)]


def test_guest_conversion_rules(spark, tmp_path):
    import datetime as dt

    from basketry.plans.customers import guest_conversion
    from basketry.schemas import ORDER_LINE_COLUMNS, ORDER_LINES_SCHEMA

    d = dt.datetime
    # made-up customers: a converts (null flag = guest, then registered), b stays a guest,
    # c starts registered, and a same-second tie is broken by the order number
    orders = [("a@example.invalid", d(2023, 1, 1), "1", None), ("a@example.invalid", d(2023, 2, 1), "2", 0),
              ("b@example.invalid", d(2023, 1, 1), "3", 1), ("b@example.invalid", d(2023, 3, 1), "4", 1),
              ("c@example.invalid", d(2023, 1, 1), "5", 0), ("c@example.invalid", d(2023, 1, 1), "6", 1)]
    rows = []
    for i, (email, t, inc, guest) in enumerate(orders):
        r = dict.fromkeys(ORDER_LINE_COLUMNS)
        r.update(item_id=i, order_id=i, market="RO", created_at=t, updated_at=t, loaded_at=t, increment_id=inc,
                 customer_email=email, customer_is_guest=guest, state="new", status="new", sku="S",
                 qty_ordered=1.0, row_total=1.0)
        rows.append(tuple(r[k] for k in ORDER_LINE_COLUMNS))
    spark.createDataFrame(rows, ORDER_LINES_SCHEMA).write.parquet(str(tmp_path / "order_lines.parquet"))
    got = [tuple(r) for r in guest_conversion(spark, str(tmp_path)).collect()]
    assert got == [("RO", 2, 1, 0.5)]


def test_cohort_offsets_cross_years(spark, tmp_path):
    import datetime as dt

    from basketry.plans.customers import customer_cohort_retention
    from basketry.schemas import ORDER_LINE_COLUMNS, ORDER_LINES_SCHEMA

    d = dt.datetime
    # made-up customers: x orders in December and again in January and March, y only in December
    orders = [("x@example.invalid", d(2022, 12, 31, 23, 0)), ("x@example.invalid", d(2023, 1, 1, 0, 5)),
              ("x@example.invalid", d(2023, 3, 15)), ("y@example.invalid", d(2022, 12, 5))]
    rows = []
    for i, (email, t) in enumerate(orders):
        r = dict.fromkeys(ORDER_LINE_COLUMNS)
        r.update(item_id=i, order_id=i, market="SK", created_at=t, updated_at=t, loaded_at=t, increment_id=str(i),
                 customer_email=email, state="new", status="new", sku="S", qty_ordered=1.0, row_total=1.0)
        rows.append(tuple(r[k] for k in ORDER_LINE_COLUMNS))
    spark.createDataFrame(rows, ORDER_LINES_SCHEMA).write.parquet(str(tmp_path / "order_lines.parquet"))
    got = sorted((r["month_offset"], r["n_active"], r["cohort_size"], r["retention"]) for r in customer_cohort_retention(spark, str(tmp_path)).collect())
    assert got == [(0, 2, 2, 1.0), (1, 1, 2, 0.5), (3, 1, 2, 0.5)]


def test_gap_of_exactly_thirty_days_counts_as_within(spark, tmp_path):
    import datetime as dt

    from basketry.plans.customers import interorder_gap_stats
    from basketry.schemas import ORDER_LINE_COLUMNS, ORDER_LINES_SCHEMA

    t = dt.datetime(2023, 4, 1, 12, 0)
    # made-up customer with gaps of exactly 30 days and of 30 days and one second
    times = [t, t + dt.timedelta(days=30), t + dt.timedelta(days=60, seconds=1)]
    rows = []
    for i, ts in enumerate(times):
        r = dict.fromkeys(ORDER_LINE_COLUMNS)
        r.update(item_id=i, order_id=i, market="IT", created_at=ts, updated_at=ts, loaded_at=ts, increment_id=str(i),
                 customer_email="z@example.invalid", state="new", status="new", sku="S", qty_ordered=1.0, row_total=1.0)
        rows.append(tuple(r[k] for k in ORDER_LINE_COLUMNS))
    spark.createDataFrame(rows, ORDER_LINES_SCHEMA).write.parquet(str(tmp_path / "order_lines.parquet"))
    (row,) = interorder_gap_stats(spark, str(tmp_path)).collect()
    assert (row["n_gaps"], row["share_within_30d"], row["n_repeat_customers"]) == (2, 0.5, 1)
    assert row["max_gap_days"] == 30 + 1 / 86400


def test_status_shares_add_up_per_market(spark, sf0001):
    from pyspark.sql import functions as F

    from basketry.plans.order_reports import order_status_mix

    totals = order_status_mix(spark, sf0001).groupBy("market").agg(F.sum("share").alias("s")).collect()
    assert totals and all(abs(r["s"] - 1.0) < 1e-12 for r in totals)


def test_every_order_line_is_in_one_of_two_loads(spark):
    from basketry.plans.order_store import in_two_loads

    rows = [(1, "2023-06-30 23:59:59"), (2, "2023-07-01 00:00:00"), (3, None)]
    lines = spark.createDataFrame(rows, "item_id int, at string").selectExpr("item_id", "cast(at as timestamp_ntz) loaded_at")
    first, second = ([r["item_id"] for r in load.orderBy("item_id").collect()] for load in in_two_loads(lines))
    assert (first, second) == ([1, 3], [2])
