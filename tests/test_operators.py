"""Operators on small hand-made rows, odd cases included."""

import datetime as dt
import os

from pyspark.sql import functions as F

from basketlake.operators import dedup
from basketlake.operators.cleaning import (
    fill_missing, flag_invalid_ints, flag_missing, label_codes,
)
from basketlake.operators.loads import (
    append_new_keys, evolve_schema, upsert_all, upsert_changed,
)
from basketlake.functions.columns import int_from_text
from basketlake.plans import audit, gold, silver
from basketlake.plans.mining import frequent_itemsets
from basketlake.schemas import LANDED
from basketlake.sources.csv import read_csv, read_landed_csv
from basketlake.sources.tables import (
    create_or_load, export_csv, overwrite_partitions, read_exported_csv, read_table,
    replace_table, table_exists,
)

D1, D2 = dt.date(2026, 1, 5), dt.date(2026, 1, 12)


def rows(df, *cols):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((x is None, x) for x in t))


def _pair(spark, data):
    return spark.createDataFrame(data, "id int, name string")


TARGET = [(1, "a"), (2, "b"), (3, None), (4, "d")]
SOURCE = [(1, "x"), (3, "c"), (4, None), (5, "e"), (None, "z")]


def test_upsert_changed_plain_inequality(spark):
    out = upsert_changed(_pair(spark, TARGET), _pair(spark, SOURCE), ["id"], ["name"])
    assert rows(out) == [(1, "x"), (2, "b"), (3, None), (4, "d"), (5, "e")]


def test_upsert_changed_null_safe(spark):
    out = upsert_changed(_pair(spark, TARGET), _pair(spark, SOURCE), ["id"], ["name"],
                         null_safe=True)
    assert rows(out) == [(1, "x"), (2, "b"), (3, "c"), (4, None), (5, "e")]


def test_upsert_all_replaces_matched_rows(spark):
    out = upsert_all(_pair(spark, TARGET), _pair(spark, SOURCE), ["id"])
    assert rows(out) == [(1, "x"), (2, "b"), (3, "c"), (4, None), (5, "e")]


def test_append_new_keys_first_row_per_key_and_rerun_appends_nothing(spark, scratch):
    schema = "order_id long, product_id long, cart_position int"
    target = spark.createDataFrame([(1, 10, 1)], schema)
    source = spark.createDataFrame([(1, 10, 9), (1, 11, 3), (1, 11, 2), (2, 10, 1)], schema)
    new = append_new_keys(target, source, ["order_id", "product_id"], ["cart_position"])
    assert rows(new) == [(1, 11, 2), (2, 10, 1)]
    path = f"{scratch}/items"
    create_or_load(spark, target, path, "append_new_keys", keys=["order_id", "product_id"],
                   order_by=["cart_position"])
    for _ in range(2):
        stored = create_or_load(spark, source, path, "append_new_keys",
                                keys=["order_id", "product_id"], order_by=["cart_position"])
    assert rows(stored) == [(1, 10, 1), (1, 11, 2), (2, 10, 1)]


def test_upsert_store_is_idempotent(spark, scratch):
    path = f"{scratch}/aisles"
    for _ in range(2):
        create_or_load(spark, _pair(spark, TARGET), path, "upsert_changed", ["id"], ["name"])
    out = rows(create_or_load(spark, _pair(spark, SOURCE), path, "upsert_changed", ["id"],
                              ["name"]))
    again = rows(create_or_load(spark, _pair(spark, SOURCE), path, "upsert_changed", ["id"],
                                ["name"]))
    assert out == again == [(1, "x"), (2, "b"), (3, None), (4, "d"), (5, "e")]


def test_evolve_schema_reads_added_column_as_null(spark):
    old = spark.createDataFrame([(1, "a")], "id int, name string")
    new = spark.createDataFrame([(2, "b", "kg")], "id int, name string, size string")
    assert rows(evolve_schema(old, new), "id", "size") == [(1, None), (2, "kg")]


def test_silver_aisles_case_and_padding_never_split_an_id(spark):
    loads = spark.createDataFrame(
        [(1, " Tea ", D1), (1, "TEA", D1), (1, "Herbal Tea", D2), (None, "x", D2),
         (2, "unassigned", D1), (3, None, D1), (3, "  ", D1)],
        "aisle_id int, aisle string, load_date date")
    assert rows(silver.silver_aisles(loads)) == [(1, "herbal tea"), (2, "unassigned"), (3, "")]


def test_first_order_flag_sees_the_unfilled_gap(spark):
    df = spark.createDataFrame([(None,), (0.0,), (7.0,)], "gap double")
    out = fill_missing(flag_missing(df, "gap", "first"), {"gap": 0.0})
    assert rows(out, "gap", "first") == [(0.0, 0), (0.0, 1), (7.0, 0)]


def test_weekday_labels(spark):
    df = spark.createDataFrame([(0,), (6,), (7,), (-1,), (None,)], "dow int")
    out = {r["dow"]: r["name"] for r in label_codes(df, "dow", "name").collect()}
    assert out == {0: "domingo", 6: "sabado", 7: None, -1: None, None: None}


def test_invalid_integer_text(spark):
    values = ["7", " 7 ", "+7", "1.5", "x", "", "2147483648", None, "8.0", "1e1", "-3"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = {r["v"]: r["v_invalid"] for r in flag_invalid_ints(df, ["v"]).collect()}
    assert [out[v] for v in values] == [0, 0, 0, 1, 1, 1, 1, 1, 1, 1, 0]


def test_fact_drops_orphans_and_aggregates_count_lines(spark):
    items = spark.createDataFrame(
        [(1, 10, 1, 1, D1), (1, 11, 2, 0, D1), (1, 12, 3, None, D1),
         (2, 10, 1, 1, D1), (9, 10, 1, 0, D1), (1, 99, 4, 0, D1), (2, 13, 2, 0, D1)],
        "order_id long, product_id long, cart_position int, reordered int, load_date date")
    orders = spark.createDataFrame(
        [(1, 100, "prior", 1, 0, 8, 0.0, 1, "domingo", D1),
         (2, 100, "train", 2, 1, 9, 7.0, 0, "segunda", D1)],
        "order_id long, user_id long, eval_set string, order_number int, day_of_week int, "
        "hour_of_day int, days_since_prior_order double, is_first_order int, day_name string, "
        "load_date date")
    products = spark.createDataFrame(
        [(10, "milk", 1, 1), (11, "tea", 1, 1), (12, "oat", 1, 1), (13, "odd", 77, 1)],
        "product_id long, product_name string, aisle_id int, department_id int")
    departments = spark.createDataFrame([(1, "dairy")], "department_id int, department_name string")
    aisles = spark.createDataFrame([(1, "milk")], "aisle_id int, aisle_name string")
    fact = gold.order_fact(items, orders, products, departments, aisles)
    assert rows(fact, "order_id", "product_id") == [(1, 10), (1, 11), (1, 12), (2, 10)]
    sales = {r["product_id"]: (r["total_sales"], r["reorder_rate"])
             for r in gold.product_sales(fact).collect()}
    assert sales[10] == (2, 1.0) and sales[12] == (1, None)
    assert rows(gold.basket_sizes(fact)) == [(1, 3), (2, 1)]
    assert rows(gold.user_order_counts(fact)) == [(100, 2)]
    mixed = fact.filter(F.col("product_id").isin(10, 11, 12) & (F.col("order_id") == 1))
    mixed = mixed.unionByName(fact.filter(F.col("order_id") == 2))
    assert sum(r["item_count"] for r in gold.demand_by_time(mixed).collect()) == 4


def test_profile_counts_duplicates_with_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "id int, v string")
    r = audit.profile_table(df, "t", "bronze", "now").first()
    assert (r["total_records"], r["duplicates"], r["column_types"]) == (3, 1, "id:int,v:string")
    empty = audit.profile_table(df.limit(0), "t", "bronze", "now").first()
    assert (empty["total_records"], empty["duplicates"]) == (0, 0)


def test_csv_quotes_and_cut_lines(spark, scratch):
    path = f"{scratch}/p.csv"
    with open(path, "w") as fh:
        fh.write('a,b,c\n1,"Pan 9"", round",4\n2,"open, to the end\n3,x\n')
    out = read_csv(spark, path, "a int, b string, c int")
    assert rows(out) == [(1, 'Pan 9", round', 4), (2, "open, to the end", None), (3, "x", None)]


def test_line_of_spaces_is_a_landed_row(spark, scratch):
    os.makedirs(f"{scratch}/aisles/2026-01-05")
    with open(f"{scratch}/aisles/2026-01-05/a.csv", "w") as fh:
        fh.write('"aisle_id",aisle\n1,tea\n\n  \n2, milk\n')
    out = read_landed_csv(spark, [f"{scratch}/aisles/*/*.csv"], LANDED["aisles"])
    assert sorted(rows(out), key=str) == [(1, "tea", D1), (2, " milk", D1), (None, None, D1)]


def test_dynamic_overwrite_keeps_other_partitions(spark, scratch):
    df = spark.createDataFrame([(1, D1), (2, D2)], "id int, load_date date")
    for dynamic, expected in [(True, [(1, D1), (3, D1), (2, D2)]), (False, [(1, D1), (3, D1)])]:
        path = f"{scratch}/parts-{dynamic}"
        overwrite_partitions(df, path, "load_date")
        batch = spark.createDataFrame([(1, D1), (3, D1)], "id int, load_date date")
        overwrite_partitions(batch, path, "load_date", dynamic=dynamic)
        got = sorted((r["id"], r["load_date"]) for r in read_table(spark, path).collect())
        assert got == sorted(expected)


def test_csv_export_round_trip(spark, scratch):
    # Made-up names with the characters an export must quote.
    df = spark.createDataFrame(
        [(1, 'Nordvik "Original", 250 g', 3, 0.5), (2, "  padded  ", 1, None),
         (3, "línea\nnueva", 2, 1.0), (4, None, 1, 0.0), (5, "", 1, 0.25), (6, "한글 豆腐", 1, 1.0)],
        "product_id long, product_name string, total_sales long, reorder_rate double")
    path = f"{scratch}/export"
    export_csv(df, path, single_file=True)
    import os
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    assert rows(read_exported_csv(spark, path, df.schema)) == rows(df)


def test_timeline_blocks_give_the_same_running_sums(spark):
    from basketlake.plans.analytics import user_order_timeline
    # Made-up orders: one shopper spans several blocks, one has a missing number.
    data = [(1, 100 + n, n, float(n % 7)) for n in range(1, 40)]
    data += [(2, 500, None, 3.0), (2, 501, 2, 4.0), (2, 502, 1, 9.0), (None, 900, 1, 1.0)]
    orders = spark.createDataFrame(data, "user_id long, order_id long, order_number int, "
                                         "days_since_prior_order double")
    small = {r["order_id"]: r["day_index"] for r in user_order_timeline(orders, 4).collect()}
    whole = {r["order_id"]: r["day_index"] for r in user_order_timeline(orders, 1 << 20).collect()}
    assert small == whole
    assert small[101] == 0.0 and small[102] == 2.0 and small[139] == sum(n % 7 for n in range(2, 40))
    assert small[502] == 0.0 and small[501] == 4.0 and small[500] == 7.0 and 900 not in small


def test_bronze_ingest_stamps_a_given_load_date(spark, scratch):
    from basketlake.plans.bronze import bronze_ingest
    path = f"{scratch}/aisles.csv"
    with open(path, "w") as fh:
        fh.write("aisle_id,aisle\n1, Tea \n2,\n\nx,milk\n")
    out = bronze_ingest(spark, "aisles", path, bronze_path=f"{scratch}/bronze",
                        load_date="2026-07-06")
    assert rows(out) == [(1, " Tea ", D_LANDED), (2, None, D_LANDED), (None, "milk", D_LANDED)]
    assert len(read_table(spark, f"{scratch}/bronze").collect()) == 3


D_LANDED = dt.date(2026, 7, 6)


def test_shuffle_width_follows_input_size():
    from basketlake.session import scale_conf, shuffle_partitions_for
    assert shuffle_partitions_for(1) == 200
    assert shuffle_partitions_for(10 * 1024 ** 4) == 81_920
    assert shuffle_partitions_for(100 * 1024 ** 4) == 200_000
    assert scale_conf(10 * 1024 ** 3)["spark.sql.shuffle.partitions"] == "200"


def test_dense_index_numbers_distinct_values_without_gaps(spark):
    from basketlake.operators.dedup import dense_index
    ids = [10 ** 12 + 7 * i for i in range(500)] * 2 + [None]
    df = spark.createDataFrame([(v,) for v in ids], "id long").repartition(7)
    out = dense_index(df, "id", "ix").collect()
    assert sorted(r["ix"] for r in out) == list(range(501))
    assert len({r["id"] for r in out}) == 501


def test_file_stream_ingests_each_file_once(spark, scratch):
    import os
    from basketlake.streaming.ingest import ingest_new_files, read_ingested
    landing, bronze_root, ck = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ck"
    os.makedirs(f"{landing}/aisles/2026-07-06")
    with open(f"{landing}/aisles/2026-07-06/aisles-000.csv", "w") as fh:
        fh.write("aisle_id,aisle\n1,tea\n2,milk\n")
    counts = []
    for step in range(3):
        if step == 2:
            os.makedirs(f"{landing}/aisles/2026-07-07")
            with open(f"{landing}/aisles/2026-07-07/aisles-000.csv", "w") as fh:
                fh.write("aisle_id,aisle\n3,oats\n")
        log = ingest_new_files(spark, landing, bronze_root, ck)
        counts.append(read_ingested(spark, bronze_root, "aisles").count())
    assert counts == [2, 2, 3]
    assert {r["file_name"]: r["rows_appended"] for r in log.collect()} == {
        "aisles/2026-07-06/aisles-000.csv": 2, "aisles/2026-07-07/aisles-000.csv": 1}


def test_reorder_rate_ignores_null_flags(spark):
    fact = spark.createDataFrame(
        [(1, 7, 10, "tea", "d", "a", 8, 0, "domingo", 1),
         (2, 7, 10, "tea", "d", "a", 8, 0, "domingo", 0),
         (3, 7, 10, "tea", "d", "a", 8, 0, "domingo", None)],
        "order_id long, user_id long, product_id long, product_name string, "
        "department_name string, aisle_name string, hour_of_day int, day_of_week int, "
        "day_name string, reordered int")
    r = gold.product_sales(fact).first()
    assert (r["total_sales"], r["reorder_rate"]) == (3, 0.5)


def test_repeat_interval_blocks_agree(spark):
    from basketlake.plans.analytics import repeat_purchase_interval
    # Made-up purchases: one shopper buys product 10 in many orders across blocks.
    data = [(1, 7, 10, n) for n in (1, 2, 5, 6, 13, 14, 30)]
    data += [(100 + i, 8, 10, n) for i, n in enumerate((3, 9))] + [(200, 8, 11, 4)]
    data += [(300, None, 10, 2), (301, 9, 10, None)]
    fact = spark.createDataFrame(data, "order_id long, user_id long, product_id long, "
                                       "order_number int")
    small = {r["product_id"]: tuple(r[1:]) for r in repeat_purchase_interval(fact, 4).collect()}
    whole = {r["product_id"]: tuple(r[1:]) for r in
             repeat_purchase_interval(fact, 1 << 20).collect()}
    assert small == whole
    assert small[10] == (2, 7, (29 + 6) / 7, 16) and small[11] == (1, 0, None, None)


def test_interrupted_replacement_keeps_every_row(spark, scratch):
    path = f"{scratch}/table"
    replace_table(spark.range(3), path)
    replace_table(read_table(spark, path).selectExpr("id + 10 AS id"), path)
    # Stopped after the old table moved away: it comes back.
    os.rename(path, f"{path}.moved")
    assert table_exists(spark, path)
    assert {r.id for r in read_table(spark, path).collect()} == {10, 11, 12}
    # Stopped before the old table became the spare: the new one stays.
    os.rename(f"{path}.spare", f"{path}.moved")
    assert table_exists(spark, path) and not os.path.exists(f"{path}.moved")
    assert {r.id for r in read_table(spark, path).collect()} == {10, 11, 12}


def test_final_line_break_is_no_integer(spark):
    df = spark.createDataFrame([("5\n",), ("5 ",)], "t string")
    assert [r[0] for r in df.select(int_from_text("t")).collect()] == [None, 5]


def test_itemsets_exactly_at_the_threshold(spark):
    fact = spark.range(100).selectExpr("id AS order_id", "IF(id < 7, 1, 2) AS product_id")
    assert {tuple(r["items"]): r.freq for r in frequent_itemsets(fact, 0.07).collect()} == {
        (1,): 7, (2,): 93}


def test_few_duplicates_are_dropped_like_any_others(spark, monkeypatch):
    """Small limits, so that hashes are sorted in several parts and compared in several groups."""
    monkeypatch.setattr(dedup, "_SORTED_TOGETHER", 300)
    monkeypatch.setattr(dedup, "_COMPARED_TOGETHER", 500)
    rows = spark.range(0, 4000, 1, 5).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 = 1 THEN id % 1000 ELSE id END AS `at`",
        "IF(id % 3 = 0 OR id % 2 = 0, NULL, 'x') AS `a.b`", "IF(id % 6 = 0, 0.0D, -0.0D) AS bits")
    assert dedup.drop_few_duplicates(rows).columns == rows.columns
    found = sorted(map(str, dedup.drop_few_duplicates(rows).selectExpr("at", "`a.b`").collect()))
    assert found == sorted(map(str, dedup.drop_duplicates(rows).selectExpr("at", "`a.b`").collect()))
    assert len(found) < 2700 and dedup.drop_few_duplicates(rows.limit(0)).isEmpty()
