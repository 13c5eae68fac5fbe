"""Whitening, vector codes and document fingerprints against plain numpy and Python."""

import random

import numpy as np
from pyspark.sql import functions as F

from farebox.llm import fingerprints, spectra, vector_codes, whitening

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, label int, `row` string, vector int, whitened int, code int, at int"


def _rows(spark, vectors):
    return spark.createDataFrame([(*row, 1, "own", 2, 3, 4, 5) for row in vectors], SCHEMA)


def _scatter(x):
    return (x - x.mean(0)).T @ (x - x.mean(0))


def test_spectra_grow_and_merge_like_a_full_decomposition():
    draw = np.random.default_rng(1)
    plain = draw.normal(size=(300, 12)) * np.arange(1, 13) + 1e5
    tied = np.repeat(draw.integers(0, 3, (20, 12)).astype(float), 9, axis=0)
    tied[:, 4] = tied[:, 7]
    tied[:, 0] = 3
    for x in (plain, tied, plain[:1], plain[:5], np.zeros((4, 12))):
        known = spectra.empty(12)
        for block in np.array_split(x, min(len(x), 7)):
            known = spectra.add_vectors(known, block)
        halves = [spectra.add_vectors(spectra.empty(12), part) for part in (x[: len(x) // 3], x[len(x) // 3 :]) if len(part)]
        merged = spectra.merge(halves[0], halves[-1]) if len(halves) == 2 else halves[0]
        exact = _scatter(x)
        for found in (known, merged):
            assert found.count == len(x) and np.allclose(found.mean, x.mean(0), rtol=1e-14)
            assert np.allclose((found.basis * found.values) @ found.basis.T, exact, atol=1e-12 * max(exact.max(), 1))
            assert np.allclose(found.basis.T @ found.basis, np.eye(12), atol=1e-12)


def test_whitened_vectors_match_numpy(spark):
    draw = np.random.default_rng(2)
    x = (draw.normal(size=(700, 10)) * np.arange(1, 11)).astype(np.float32)
    odd = [None, [], [NAN] * 10, [None] * 10, [INF] * 10, [1.0]]
    rows = _rows(spark, [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)])
    fitted = whitening.fit_whitening(rows.repartition(40), 4)  # more spectra than one task merges
    values, basis = np.linalg.eigh(_scatter(x.astype(float)) / len(x))
    assert np.allclose(fitted.variances, values[:-5:-1], rtol=1e-10)
    assert np.isclose(fitted.total_variance, values.sum())
    white = whitening.whiten(rows, fitted)
    assert white.columns == [*[c for c in rows.columns if c != "whitened"], "whitened"]
    found = {row.vec_id: row for row in white.collect()}
    expected = (x - x.astype(float).mean(0)) @ basis[:, :-5:-1] / np.sqrt(values[:-5:-1])
    got = np.array([found[i].whitened for i in range(len(x))])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-6) and found[3].row == "own"
    assert all(found[1000 + i].whitened is None for i in range(len(odd)))


def test_whitening_without_spread_or_vectors(spark):
    same = _rows(spark, [(i, [2.0, 1.0]) for i in range(5)])
    fitted = whitening.fit_whitening(same)
    assert fitted.total_variance == 0
    assert {tuple(row.whitened) for row in whitening.whiten(same, fitted).collect()} == {(None, None)}
    assert whitening.fit_whitening(same.limit(0)) is None


def _plain_codes(x, parts, entries, rounds):
    split = x.reshape(len(x), parts, -1).transpose(1, 0, 2)
    books = split[:, :entries].copy()
    for step in range(rounds + 1):
        squares = ((split[:, :, None] - books[:, None]) ** 2).sum(3)
        code = squares.argmin(2)
        for part in range(parts if step < rounds else 0):
            for entry in set(code[part].tolist()):
                own = split[part][code[part] == entry]
                books[part, entry] = own.sum(0) // len(own)
    return code.T, squares.min(2).sum(0), books


def test_vector_codes_match_full_rescans(spark):
    draw = np.random.default_rng(3)
    x = draw.integers(-3, 4, (400, 8))  # few values, so that many distances tie
    x[300:] = x[7]
    ids = draw.permutation(1000)[:400]
    ids.sort()
    odd = [None, [], [NAN] * 8, [None] * 8, [INF] * 8, [1.0] * 3, [1.0] * 12]
    rows = [(int(i), v.tolist()) for i, v in zip(ids, x / 4)] + [(2000 + i, v) for i, v in enumerate(odd)]
    random.Random(1).shuffle(rows)
    for rounds in (0, 1, 2, 6):
        coded, books = vector_codes.compress_vectors(_rows(spark, rows).repartition(5), 4, 9, rounds, scale=4, keep=("row", "code"))
        assert coded.columns == ["vec_id", "row", "code", "error"]
        found = coded.toDF("id", "row", "parts", "error").orderBy("id").collect()
        code, error, expected = _plain_codes(x, 4, 9, rounds)
        assert [row.id for row in found] == ids.tolist()
        assert [list(row.parts) for row in found] == code.tolist()
        assert [row.error for row in found] == error.tolist() and (books == expected).all()


def test_vector_codes_of_few_and_no_vectors(spark):
    few = _rows(spark, [(1, [1.0] * 16), (1, [1.0] * 16), (None, [3e38] * 16)])
    found = vector_codes.compress_vectors(few).rows.collect()
    assert [row.error for row in found] == [0, 0, 0]
    none = vector_codes.compress_vectors(few.limit(0))
    assert none.rows.count() == 0 and none.codebooks.size == 0


def _paragraphs(count, seed):
    pick = random.Random(seed)
    words = ["".join(pick.choices("adeilnorst", k=pick.randint(2, 9))) for _ in range(400)]
    return [" ".join(pick.choices(words, k=pick.randint(1, 60))) for _ in range(count)]


def test_fingerprints_add_up_and_forget_the_order(spark):
    lines = _paragraphs(40, 1)
    mixed = lines[:]
    random.Random(2).shuffle(mixed)
    texts = ["\n".join(part) for part in (lines, mixed, lines[:30], lines[30:], lines[:-1] + [lines[-1] + " more"], _paragraphs(40, 9))]
    row = spark.createDataFrame([texts], [f"t{i}" for i in range(6)])
    whole, other_order, start, end, changed, unlike = (fingerprints.fingerprint(f"t{i}") for i in range(6))
    found = row.select(whole.alias("whole"), other_order.alias("order"), start.alias("start"), end.alias("end"), changed.alias("changed"), unlike.alias("unlike"))
    found = found.select(
        (F.col("whole") == F.col("order")).alias("same"),
        (fingerprints.with_paragraphs("start", "end") == F.col("whole")).alias("put_in"),
        (fingerprints.without_paragraphs("whole", "end") == F.col("start")).alias("taken_out"),
        *[fingerprints.likeness("whole", name).alias(name) for name in ("order", "changed", "start", "unlike")],
    ).first()
    assert found.same and found.put_in and found.taken_out and found.order == 1
    assert 0.9 < found.changed < 1 and 0.6 < found.start < 1 and found.unlike < 0.45


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", "\n", "a", "a\na", "\x00", "中文" * 500, "x" * 300_000, "word " * 50_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", fingerprints.fingerprint("text").alias("f"))
    found = rows.select("text", fingerprints.as_text("f").alias("f"), fingerprints.likeness("f", "f").alias("own")).collect()
    assert found[0].f == found[1].f and len({row.f for row in found}) == len(texts) - 1
    assert {len(row.f) for row in found} == {len(found[0].f)} and {row.own for row in found} == {1.0}


def test_every_row_meets_the_next(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 7)
    ids = [i * i % 1009 for i in range(1, 120)] + [None, None, 3, 3]
    rows = [(i, f"text {n:03}", n) for n, i in enumerate(ids)]
    for part in (rows, rows[:1], [(None, "alone", 0)], []):
        docs = spark.createDataFrame(part, "doc_id long, text string, guest int")
        found = fingerprints.with_next(docs, "doc_id", "text").collect()
        order = sorted(part, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
        expected = {a[1]: b[1] for a, b in zip(order, order[1:] + order[:1])}
        assert {row.text: row.next.text for row in found} == expected and len(found) == len(part)
