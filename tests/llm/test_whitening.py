"""Whitening against numpy on small vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from sprintlens.llm.whitening import fit_whitening, whitened

VECTORS = "id long, v array<float>, n string, word string"


def frame(spark, vectors):
    rows = [(k, None if v is None else [None if x is None else float(x) for x in v], "x", "y") for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, VECTORS).repartition(3)


def result(spark, vectors, components=2):
    rows = frame(spark, vectors)
    found = whitened(rows, fit_whitening(rows, "v", components), "v", ["id", "word"])
    return {(r["id"], r["component"]): r for r in found.collect()}


def test_whitened_vectors_match_numpy(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) + draw.normal(size=6) * 50).astype(np.float32).tolist()
    odd = [None, [], [None] * 6, [float("nan")] + [0] * 5, [float("inf")] * 6]
    found = result(spark, [*vectors, *vectors[:40], *vectors[:1] * 200, *odd])
    assert {k for k, _ in found} == set(range(540))  # repeated vectors all come out, unusable ones don't

    x = np.floor(256 * np.array(vectors, np.float64))  # the fit has repeated vectors once
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    for component in (1, 2):
        want = (x - x.mean(0)) @ directions[:, -component] / np.sqrt(values[-component])
        got = np.array([found[k, component]["whitened"] for k in range(300)])
        assert min(abs(got - want).max(), abs(got + want).max()) < 1e-8
        assert found[0, component]["explained"] == pytest.approx(values[-component] / values.sum())
        assert found[300, component]["whitened"] == got[0]
    whole = x.astype(np.int64)
    assert [int(found[k, 1]["deviation"]) for k in range(300)] == ((300 * whole - whole.sum(0)) ** 2).sum(1).tolist()
    assert found[0, 1]["n"] == 300 and found[0, 1]["identity_error"] < 1e-9


def test_huge_entries_are_summed_exactly(spark):
    vectors = [[3e9, 1], [-2e9, 2], [5e9, 3], [1, 4e12]]
    found = result(spark, vectors)
    whole = [[int(256 * np.float32(x)) for x in v] for v in vectors]
    sums = [sum(column) for column in zip(*whole)]
    for k, v in enumerate(whole):
        assert int(found[k, 1]["deviation"]) == sum((4 * a - s) ** 2 for a, s in zip(v, sums))
    assert found[0, 1]["identity_error"] < 1e-9
    assert len(result(spark, [[3e38, 1], [-3e38, 2]])) == 4


def test_vectors_of_other_lengths_and_without_variance(spark):
    found = result(spark, [[1, 2, 3], [2, 3, 5], [7, 7], [7, 7], [5]])
    assert {k for k, _ in found} == {0, 1, 2, 3, 4} and found[0, 1]["n"] == 2 and found[2, 1]["n"] == 1
    assert abs(found[0, 1]["whitened"]) == pytest.approx(1) and found[0, 2]["whitened"] is None
    assert found[2, 1]["whitened"] is None and found[2, 1]["explained"] == 0 and found[2, 1]["identity_error"] is None
    assert (4, 2) not in found  # a vector has no more components than entries


def test_no_vectors(spark):
    assert not result(spark, []) and not result(spark, [None, []])
