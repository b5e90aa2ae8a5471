"""Whitening, hard negatives and repeated words against brute force, on tables made up here; queries are compared whole."""

import hashlib
import re

import numpy as np
import pytest

from churnwatch.llm import hard_negatives, queries, whitening, word_repeats

RNG = np.random.default_rng(8)


@pytest.fixture(scope="module")
def vectors():
    """Random vectors with two of a kind, very common ones, and missing or infinite parts."""
    v = RNG.standard_normal((240, 40)) / 6
    v[:, 39] = 0.25  # all agree here
    v[100:180] = v[100]
    rows = [(i, [float(x) for x in np.float32(r)], int(RNG.integers(0, 3))) for i, r in enumerate(v)]
    return rows + [(900, None, 1), (950, [None] * 40, 1), (951, [float("nan")] * 40, 2), (952, [float("inf")] * 40, 2), (1000, rows[5][1], None)]


@pytest.fixture(scope="module")
def folder(spark, vectors, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    # extra columns bear names that the operators use themselves
    spark.createDataFrame([(*r, 1, "x") for r in vectors], "vec_id long, embedding array<float>, label int, n int, words string").repartition(5).write.parquet(
        f"{path}/embeddings.parquet")
    return path


def finite(vectors, scale):
    whole = [r for r in vectors if r[1] and all(x is not None and np.isfinite(x) for x in r[1])]
    return whole, np.floor(np.array([r[1] for r in whole]) * scale).astype(np.int64)


def test_whitened_vectors(spark, vectors, folder):
    whole, x = finite(vectors, 64)
    x, n = x + 1_000_000, len(whole)
    off = n * x - x.sum(0)
    values, turns = np.linalg.eigh((off / n).T @ (off / n) / n)
    values, turns = values[::-1][:32], turns[:, ::-1][:, :32]
    white = off / n @ turns / np.sqrt(values)
    found = queries.whitened_vectors(spark, folder).toPandas().sort_values(["vec_id", "component"])
    assert found["vec_id"].tolist() == [r[0] for r in whole for _ in range(32)]
    assert found["deviation"].tolist() == [int(d) for d in (off ** 2).sum(1) for _ in range(32)]
    own = found["whitened"].to_numpy().reshape(-1, 32)
    assert np.abs(own * np.sign((own * white).sum(0)) - white).max() < 1e-8
    assert np.allclose(found["explained"].to_numpy()[:32], values / (off / n).var(0).sum(), rtol=1e-9)
    assert found["identity_error"].max() < 1e-9 and set(found["n"]) == {n}


@pytest.mark.parametrize("matrix", [np.eye(50), np.diag(np.r_[1e6, np.ones(49)]), np.diag(2.0 ** -np.arange(50)), np.diag(np.r_[np.ones(5), np.zeros(45)])])
def test_components_of_odd_spectra(matrix):
    """Equal eigenvalues, one far above the others, a steep fall, and too few of them."""
    turn = np.linalg.qr(RNG.standard_normal((50, 50)))[0]
    matrix = turn @ matrix @ turn.T
    values, found = whitening.leading_components(lambda q: matrix @ q, 50, 8)
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1][:8]).max() <= 1e-9 * values[0]
    assert np.abs(found.T @ found - np.eye(8)).max() < 1e-9 and np.abs(matrix @ found - found * values).max() <= 1e-9 * values[0]


def test_whitening_without_variance_and_of_large_numbers(spark):
    shape = "vec_id long, vector array<long>"
    for rows in ([], [(1, None)], [(1, [3, 4]), (2, [3, 4])]):
        table = spark.createDataFrame(rows, shape)
        fit = whitening.fit_whitening(table)
        assert fit.components.shape[1] == 0 and [r.whitened for r in whitening.whiten(table, fit).collect()] == [[] for _ in rows if rows[0][1]]
    table = spark.createDataFrame([(1, [2 ** 40, 0]), (2, [-2 ** 40, 0])], shape)
    assert [int(r.deviation) for r in whitening.whiten(table, whitening.fit_whitening(table)).collect()] == [2 ** 82] * 2
    with pytest.raises(ValueError):
        whitening.fit_whitening(spark.createDataFrame([(1, [1]), (2, [1, 2])], shape))


@pytest.mark.parametrize("block", [hard_negatives.BLOCK, 2])
def test_mined_negatives(spark, vectors, folder, block, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    whole, v = finite([r for r in vectors if r[2] is not None], 256)
    ids = np.array([r[0] for r in whole])
    labels = np.array([(r[2] + 1) % 10 if r[0] % 7 == 0 else r[2] for r in whole])
    expected = set()
    for a in np.flatnonzero(ids % 50 == 0):
        score = v @ v[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            expected |= {(ids[a], ids[p], rank, ids[i], score[p], score[i]) for rank, i in enumerate(near, 1)}
    assert expected and set(map(tuple, queries.mined_negatives(spark, folder).collect())) == expected


def test_mined_negatives_of_nothing(spark):
    table = spark.createDataFrame([(1, 0, [1, 2]), (1, 1, [1, 2]), (None, 1, [1, 2]), (3, None, [1, 2]), (4, 1, None)], "vec_id long, label int, vector array<long>")
    assert hard_negatives.hard_negatives(table, table.vec_id == 1).count() == 0
    assert hard_negatives.hard_negatives(table.limit(0), table.vec_id == 1).count() == 0


def passages():
    """Made-up texts that share passages at their start, middle and end, in many copies, and near the length of a window."""
    word = lambda n: [f"w{i}" for i in RNG.integers(0, 10 ** 6, n)]
    common, edge, long_ = word(70), word(50), word(20_000)
    texts = [None, "", " \n ", " ".join(edge[:49]), " ".join(edge), "\t".join(edge) + "\n", " ".join(long_), " ".join(long_[300:9000] + word(3)), "same " * 300]
    texts += [" ".join(word(int(RNG.integers(0, 60))) + common + word(int(RNG.integers(0, 60)))) for _ in range(40)]
    return [*enumerate(texts), (3, " ".join(common)), (None, " ".join(common)), (None, " ".join(common)), (7, texts[7])]


@pytest.mark.parametrize("crowded", [word_repeats.CROWDED, 2])
def test_repeated_words_removed(spark, tmp_path, crowded, monkeypatch):
    monkeypatch.setattr(word_repeats, "CROWDED", crowded)
    rows = passages()
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    place, first = [float("inf") if k is None else k for k, _ in rows], {}
    for k, w in zip(place, words):
        for i in range(len(w) - 49):
            first[tuple(w[i:i + 50])] = min(k, first.get(tuple(w[i:i + 50]), k))
    expected = []
    for k, (key, _), w in zip(place, rows, words):
        gone = {j for i in range(len(w) - 49) if first[tuple(w[i:i + 50])] < k for j in range(i, i + 50)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        expected.append((key, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, row int, least int").repartition(4)
    table.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, queries.repeated_words_removed(spark, str(tmp_path)).collect()), key=str) == sorted(expected, key=str)
    assert word_repeats.remove_repeated_words(table.limit(0)).count() == 0
