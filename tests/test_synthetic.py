"""The customer generator: deterministic, partition-independent, well-formed."""

import datetime as dt
import re

from basketlake.plans.synthetic import synthetic_customers

AS_OF = dt.date(2026, 7, 10)


def _cpf_ok(cpf):
    d = [int(c) for c in cpf if c.isdigit()]
    v1 = sum(d[i] * (10 - i) for i in range(9)) % 11
    v1 = 0 if v1 < 2 else 11 - v1
    v2 = (sum(d[i] * (11 - i) for i in range(9)) + v1 * 2) % 11
    v2 = 0 if v2 < 2 else 11 - v2
    return d[9] == v1 and d[10] == v2


def test_generated_customers(spark):
    one = synthetic_customers(spark, 300, 42, AS_OF)
    rows = one.collect()
    assert len(rows) == 300 and len(one.columns) == 11
    for partitions in (1, 7):
        spread = synthetic_customers(spark, 300, 42, AS_OF, partitions=partitions).collect()
        assert sorted(map(tuple, rows)) == sorted(map(tuple, spread))
    assert sorted(map(tuple, synthetic_customers(spark, 300, 42, AS_OF).collect())) == \
        sorted(map(tuple, rows))
    assert sorted(map(tuple, synthetic_customers(spark, 300, 7, AS_OF).collect())) != \
        sorted(map(tuple, rows))
    for r in rows:
        assert re.fullmatch(r"\d{3}\.\d{3}\.\d{3}-\d{2}", r["cpf"]) and _cpf_ok(r["cpf"])
        age = (AS_OF - r["birth_date"]).days / 365.25
        assert 18 <= age <= 70
        assert re.fullmatch(r"[a-z]+\.[a-z]+\d+@[a-z.]+", r["email"])
        assert r["load_date"] == AS_OF and r["state"] and r["city"]
