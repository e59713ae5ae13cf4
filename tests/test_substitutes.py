"""Substitutes share their company on receipts but not the receipts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from basketlake import jobs
from basketlake.plans.substitutes import product_substitutes


def _facts(folder: str, spark) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Product ids, the lift of each pair, and the cosine of the positive log lifts of each pair."""
    lines = (spark.read.parquet(f"{folder}/receipt_item_loads.parquet")
             .where("receipt_id IS NOT NULL AND product_id IS NOT NULL")
             .select("receipt_id", "product_id").distinct().toPandas())
    _, receipt = np.unique(lines["receipt_id"], return_inverse=True)
    ids, product = np.unique(lines["product_id"], return_inverse=True)
    held = np.zeros((receipt.max() + 1, len(ids)), np.float32)
    held[receipt, product] = 1
    often = held.sum(axis=0) >= 20
    ids, held = ids[often], held[:, often]
    both = (held.T @ held).astype(np.float64)
    lift = both * len(held) / np.outer(np.diag(both), np.diag(both))
    weight = np.log(np.maximum(lift, 1))
    np.fill_diagonal(weight, 0)
    length = np.linalg.norm(weight, axis=1)
    return ids, lift, weight @ weight.T / np.maximum(np.outer(length, length), 1e-12)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_substitutes_share_their_company(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    ids, lift, alike = _facts(folder, spark)
    found = jobs.product_substitutes(spark, folder).collect()
    assert len(found) == 5 * len(ids) and all(r.product_id != r.substitute_id for r in found)
    first = [(np.searchsorted(ids, r.product_id), np.searchsorted(ids, r.substitute_id))
             for r in found if r.rank == 1]
    among_all = alike[~np.eye(len(ids), dtype=bool)].mean()
    assert np.mean([alike[pair] for pair in first]) >= 2 * among_all
    assert np.mean([lift[pair] < 1 for pair in first]) > 0.5
    by_product = {}
    for r in sorted(found, key=lambda r: r.rank):
        by_product.setdefault(r.product_id, []).append(r.similarity)
    assert all(s == sorted(s, reverse=True) for s in by_product.values())


def test_made_up_receipts(spark):
    """Tea and coffee go with milk, never with each other; bread is rare; one row has no product."""
    tea, coffee, milk, soap, bread = range(1, 6)
    rows = [(i, p) for i in range(300) for p in
            ([tea, milk], [coffee, milk], [soap])[i % 3] + [None]] + [(400, bread), (None, tea)]
    found = product_substitutes(spark.createDataFrame(rows * 2, "receipt_id long, product_id long"))
    best = {r.product_id: r.substitute_id for r in found.collect() if r.rank == 1}
    assert found.count() == 4 * 3 and (best[tea], best[coffee]) == (coffee, tea)
    assert product_substitutes(spark.createDataFrame([], "receipt_id long, product_id long")).isEmpty()
