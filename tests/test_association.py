"""Binned chi-square against SQL; phi-K against known correlations."""

from __future__ import annotations

import numpy as np

from screenlab.operators.association import phik_from_chi2
from screenlab.plans import association
from tests.compare import assert_same, run_sql


def test_chi2_pairs_match_sql(spark, sf_small):
    assert_same(association.chi2_pairs(spark, sf_small), run_sql(sf_small, "chi2_pairs"), ["col_x", "col_y"],
                rtol=1e-7)


def _binned_chi2_sample(rho, n=20000, bins=10, seed=3):
    rng = np.random.default_rng(seed)
    xy = rng.multivariate_normal([0, 0], [[1, rho], [rho, 1]], size=n)
    hx = np.histogram2d(xy[:, 0], xy[:, 1], bins=bins)[0]
    hx = hx[hx.sum(axis=1) > 0][:, hx.sum(axis=0) > 0]
    r, c = hx.shape
    e = np.outer(hx.sum(axis=1), hx.sum(axis=0)) / n
    chi2 = float(((hx - e) ** 2 / e).sum())
    return chi2, n, r, c


def test_phik_recovers_correlation():
    for rho in (0.3, 0.6, 0.9):
        chi2, n, r, c = _binned_chi2_sample(rho)
        est = phik_from_chi2(chi2, n, r, c)
        assert abs(est - rho) < 0.08, (rho, est)


def test_phik_limits():
    assert phik_from_chi2(3.0, 100, 3, 3) == 0.0
    assert phik_from_chi2(300.0, 100, 3, 3) == 1.0
    assert phik_from_chi2(None, 100, 3, 3) is None


def test_phik_matrix_and_screen(spark, sf_small):
    m = association.phik_matrix(spark, sf_small).collect()
    assert len(m) == 81
    assert all(r.phik is None or 0.0 <= r.phik <= 1.0 for r in m)
    screen = association.feature_screen(spark, sf_small).collect()
    assert len(screen) == 8 and sum(r.keep for r in screen) == 4
