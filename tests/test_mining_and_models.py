"""Basket mining against brute force, and the models on held-out shoppers."""

import itertools
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from basketlake import jobs
from basketlake.plans import mining
from compare import data_dir


def _fact(spark, scale="odd", **kw):
    return jobs.Silver(spark, data_dir(scale)).fact(**kw)


def _brute_force(fact):
    baskets = [set(r["items"]) for r in mining.baskets(fact).collect()]
    singles = Counter(p for b in baskets for p in b)
    pairs = Counter(pair for b in baskets for pair in itertools.combinations(sorted(b), 2))
    return baskets, singles, pairs


def test_pairs_and_rules_match_brute_force(spark):
    fact = _fact(spark)
    baskets, singles, pairs = _brute_force(fact)
    got = {(r[0], r[1]): r[2] for r in mining.product_pair_counts(fact, 40).collect()}
    assert got == {k: v for k, v in pairs.items() if v >= 40}
    total = len(baskets)
    rules = {(r["antecedent"], r["consequent"]): r for r in
             mining.association_rules(fact, 40, 0.2).collect()}
    want = {}
    for (a, b), n in pairs.items():
        if n < 40:
            continue
        for x, y in ((a, b), (b, a)):
            conf = n / singles[x]
            if conf >= 0.2:
                want[(x, y)] = (n / total, conf, conf / (singles[y] / total))
    assert rules.keys() == want.keys()
    for key, (support, conf, lift) in want.items():
        r = rules[key]
        assert abs(r["support"] - support) < 1e-9 and abs(r["confidence"] - conf) < 1e-9
        assert abs(r["lift"] - lift) < 1e-6


def test_frequent_itemsets_complete_and_closed_under_subsets(spark):
    fact = _fact(spark)
    baskets, singles, pairs = _brute_force(fact)
    sets = {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(fact, 0.02).collect()}
    need = 0.02 * len(baskets)
    assert {(p,): n for p, n in singles.items() if n >= need} == \
        {k: v for k, v in sets.items() if len(k) == 1}
    assert {k: v for k, v in pairs.items() if v >= need} == \
        {k: v for k, v in sets.items() if len(k) == 2}
    for items, freq in sets.items():
        assert list(items) == sorted(set(items))
        assert freq == sum(1 for b in baskets if set(items) <= b)
        for sub in itertools.combinations(items, len(items) - 1):
            assert not sub or sub in sets


def test_sets_are_counted_on_bits_of_many_baskets(spark, monkeypatch):
    monkeypatch.setattr(mining, "_BITS_AT_ONCE", 64)
    monkeypatch.setattr(mining, "_SETS_AT_ONCE", 2)
    rng = np.random.default_rng(3)
    made_up = [sorted({*rng.integers(0, 8, 6).tolist(), 1 << 40}) for _ in range(150)] + [[]]
    sets = list(itertools.combinations([0, 2, 5, 6, 1 << 40], 3))
    ids = np.array([0, 2, 5, 6, 1 << 40])
    baskets = spark.createDataFrame([(b,) for b in made_up], "items array<long>")
    found = (baskets.mapInArrow(mining._count_sets(ids, np.searchsorted(ids, np.array(sets))), "place long, freq long")
             .groupBy("place").agg(F.sum("freq")).collect())
    assert {sets[r[0]]: r[1] for r in found} == {s: sum(set(s) <= set(b) for b in made_up) for s in sets}


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    ranked = sorted([(p, 1) for p in pos] + [(p, 0) for p in neg])
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg = (i + 1 + j) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if ranked[k][1] == 1)
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def _plain_gap_features(orders):
    from pyspark.sql import Window
    orders = orders.filter(F.col("user_id").isNotNull())
    w = Window.partitionBy("user_id").orderBy(F.col("order_number").asc_nulls_last(), "order_id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    prior = F.col("eval_set") == "prior"
    gap = F.when(prior & (F.col("is_first_order") == 0), F.col("days_since_prior_order"))
    # Only prior orders are history; their gaps may be null.
    history = F.collect_list(F.when(prior, F.struct(gap.alias("gap")))).over(before)
    return orders.select(
        "order_id", F.avg(gap).over(before).alias("prev_mean_gap"),
        F.stddev_samp(gap).over(before).alias("prev_std_gap"),
        F.get(history, F.size(history) - 1)["gap"].alias("last_gap"),
        F.get(history, F.size(history) - 2)["gap"].alias("last_gap_2"),
        F.size(history).alias("prev_orders"), F.max(gap).over(before).alias("prev_max_gap"))
