import numpy as np
import pytest

from shelfsync.llm import vector_codes as V


def plain_nearest(entries, parts):
    apart = ((parts[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)
    return apart.argmin(axis=1), apart.min(axis=1)


@pytest.mark.parametrize("spread", [3, 60, 2000])
def test_search_equals_trying_every_entry(spread):
    rng = np.random.default_rng(spread)
    entries = rng.integers(-spread, spread, size=(97, 5))
    entries[40:50] = entries[10:20]  # equal entries: the lower index wins
    parts = np.vstack([rng.integers(-spread, spread, size=(500, 5)), entries, entries[:, ::-1]])
    found, best = V.nearest(entries, parts)
    index, apart = plain_nearest(entries, parts)
    assert (found == index).all() and (best == apart).all()


def test_codes_equal_plain_clustering(spark):
    rng = np.random.default_rng(2)
    vectors = [[float(np.float32(x)) for x in rng.normal(size=10)] for _ in range(300)]
    rows = [(i * 3 % 300, v, None if i % 5 == 0 else i % 3, "x") for i, v in enumerate(vectors) if i < 299]
    odd = [None, [], [None] * 10, [1.0] * 9 + [None], [float("nan")] * 10, [float("inf")] * 10, [1.0] * 8, [1e30] * 10]
    given = spark.createDataFrame(rows + [(1000 + i, v, 1, "x") for i, v in enumerate(odd)] + rows[:2],
                                  "vec_id long, vector array<double>, label int, Code string")
    kept = V.usable_vectors(given, "vector")
    books = V.fit_codebooks(kept, parts=4, entries=20, rounds=3)
    coded = V.encode_vectors(kept, books)
    assert coded.columns == ["vec_id", "label", "code", "error"]

    whole = sorted((i, tuple(np.floor(1024 * np.array(v)).astype(int))) for i, v, *_ in rows + rows[:2])
    x = np.array([v for _, v in whole])
    codes, errors = np.zeros((len(x), 4), dtype=int), np.zeros(len(x), dtype=int)
    for part, columns in enumerate(np.array_split(np.arange(10), 4)):
        own = x[:, columns]
        book = own[:20].copy()
        for _ in range(3):
            index, _ = plain_nearest(book, own)
            book = np.array([own[index == e].sum(axis=0) // (index == e).sum() if (index == e).any() else book[e] for e in range(20)])
        assert (book == books[part]).all()
        codes[:, part], apart = plain_nearest(book, own)
        errors += apart
    expected = sorted((i, "".join(f"{c:02x}" for c in code), int(e)) for (i, _), code, e in zip(whole, codes, errors))
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in coded.collect()) == expected


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<float>")
    kept = V.usable_vectors(empty, "vector")
    assert V.fit_codebooks(kept) == [] and V.encode_vectors(kept, []).count() == 0
