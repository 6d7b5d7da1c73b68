"""Rule tables: many keywords and size bands, held against trying every rule."""

import random

import pytest

from shelfsync.operators import rules as R

SCHEMA = "rule_id long, kind string, priority long, keyword string, up_to_bytes long, amount long"


def test_first_keyword_in_priority_order(spark):
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abc-音A") for _ in range(n))
    rules = [(i, "group_wait", rng.randrange(5), word(rng.randrange(1, 8)), None, i) for i in range(300)]
    void = [(900, "group_wait", -1, "", None, 1), (901, "group_wait", -1, None, None, 1), (902, "group_wait", -1, "a", None, None),
            (903, "group_wait", -1, "a", None, -5), (904, "other", -1, "a", None, 1)]
    names = [word(rng.randrange(30)) for _ in range(200)]
    table = spark.createDataFrame(rules + void + [(905, "dead_message", 0, "x", None, None)], SCHEMA)
    found = {r["text"]: (r["keyword"], r["amount"]) for r in R.group_waits(spark.createDataFrame([(n,) for n in names + [None]], "name string"), table).collect()}
    expected = {}
    for name in names:
        hits = [(p, i, k, amount) for i, _, p, k, _, amount in rules if k in name]
        if hits:
            expected[name] = min(hits)[2:]
    assert found == expected
    assert {r["rule_id"]: r["reason"] for r in R.void_rules(table).collect()} == {
        900: "no keyword", 901: "no keyword", 902: "no amount", 903: "no amount", 904: "unknown kind"}


def test_a_hundred_thousand_keywords(spark):
    rules = spark.range(100_000).selectExpr("id rule_id", "'group_wait' kind", "id priority", "concat('-GRP', id, '.') keyword",
                                            "CAST(NULL AS LONG) up_to_bytes", "id amount")
    names = spark.range(20_000).selectExpr("concat('Film.', id, '-GRP', id * 7, '.mkv') name")
    found = R.group_waits(names, rules)
    assert "CartesianProduct" not in (plan := found._jdf.queryExecution().toString()) and "NestedLoop" not in plan
    assert found.filter("keyword = concat('-GRP', amount, '.')").count() == len(range(0, 100_000, 7))


def test_size_bands_equal_trying_every_band(spark):
    rng = random.Random(5)
    bounds = [rng.randrange(1 << rng.randrange(1, 50)) for _ in range(400)] + [0, 5, 5]
    rules = [(i, "size_wait", rng.randrange(3), None, b, i) for i, b in enumerate(bounds)]
    sizes = [0, 1, 5, 6, *bounds, *[b + 1 for b in bounds], max(bounds) + 1, 1 << 60]
    given = spark.createDataFrame([(s,) for s in [*sizes, None]], "basis_bytes long")
    for more in [], [(999, "size_wait", 0, None, None, 7)]:
        table = spark.createDataFrame(rules + more, SCHEMA)
        found = {r["basis_bytes"]: r["amount"] for r in R.size_waits(given, table).collect()}
        fits = {s: [(float("inf") if b is None else b, p, i, a) for i, _, p, _, b, a in rules + more if b is None or b >= s] for s in sizes}
        assert found == {s: min(all_)[3] for s, all_ in fits.items() if all_}


def test_bands_with_gaps_or_overlaps_are_refused(spark):
    bands = lambda *bounds: spark.createDataFrame([(i, "size_wait", 0, None, b, 1) for i, b in enumerate(bounds)], SCHEMA)
    R.check_bands(bands(10, 20, None))
    for wrong, message in ((10, 20), "gap"), ((10, 10, None), "overlap"), ((None, None), "overlap"), ((), "gap"):
        with pytest.raises(ValueError, match=message):
            R.check_bands(bands(*wrong))
