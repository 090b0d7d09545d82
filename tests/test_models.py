"""Fitting against a brute-force NumPy fit, plus the cases with no model."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest

from shelfcast.functions.terms import HINGE_POINTS, fitted_slots
from shelfcast.operators.models import fit_models, latest_usable_models
from shelfcast.operators.panel import dense_panel
from shelfcast.sources.tables import MODEL_VERSIONS, SPEC_GRID

SPECS = [(1, "additive", 4, 3, 3, 0.1), (4, "multiplicative", 4, 3, 3, 0.1), (7, "multiplicative", 0, 1, 1, 0.1),
         (8, "additive", 4, 3, 3, 0.0), (3, "additive", 4, 2, 1, 1.0)]


def _terms(d: datetime.date, start: datetime.date, end: datetime.date, promo: int, hol: int) -> list[float]:
    tau = (d - start).days / (end - start).days
    e = (d - datetime.date(1970, 1, 1)).days
    row = [1.0, tau] + [max(0.0, tau - c) for c in HINGE_POINTS]
    for period in (7.0, 365.25):
        for k in (1, 2, 3):
            row += [math.sin(2 * math.pi * k * e / period), math.cos(2 * math.pi * k * e / period)]
    return row + [float(promo), float(hol)]


def brute_force(rows, spec):
    _, mode, cps, wo, yo, ridge = spec
    start, end = rows[0][0], rows[-1][0]
    x = np.array([_terms(d, start, end, p, h) for d, _, p, h in rows])
    y = np.array([float(u) for _, u, _, _ in rows])
    if mode == "multiplicative":
        y = np.log1p(y)
    slots = fitted_slots(cps, wo, yo, (end - start).days >= 364)
    xs = x[:, slots]
    pen = np.eye(len(slots)) * ridge
    pen[0, 0] = 0.0
    a = xs.T @ xs + pen
    if np.linalg.matrix_rank(a) < len(slots):
        return None
    beta = np.linalg.solve(a, xs.T @ y)
    sse = float(((y - xs @ beta) ** 2).sum())
    coef = np.zeros(20)
    coef[slots] = beta
    return coef, math.sqrt(sse / (len(rows) - len(slots)))


def _series(n_days: int, seed: int, start=datetime.date(2024, 3, 1)):
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n_days):
        d = start + datetime.timedelta(days=i)
        promo = int(rng.random() < 0.1)
        hol = int(d.month == 12 and d.day >= 20)
        units = int(max(0, 20 + 5 * math.sin(i / 3) + 8 * promo + rng.normal(0, 3)))
        out.append((d, units, promo, hol))
    return out


def _panel(spark, series_rows):
    data = [("SKU_A", f"STORE_{k}", d, "Food", u, p, h, 1.0, datetime.datetime(2024, 1, 1))
            for k, rows in series_rows.items() for d, u, p, h in rows]
    hist = spark.createDataFrame(data, "sku_id string, store_id string, date date, category string, units_sold bigint, "
                                       "is_promotion int, is_holiday int, unit_price double, loaded_at timestamp")
    return dense_panel(hist)


@pytest.mark.parametrize("spec", SPECS, ids=[str(s[0]) for s in SPECS])
def test_fit_matches_brute_force(spark, spec):
    series = {1: _series(400, 1), 2: _series(200, 2)}
    grid = spark.createDataFrame([spec], SPEC_GRID)
    got = {r.store_id: r for r in fit_models(_panel(spark, series), grid, spec_id=spec[0]).collect()}
    for k, rows in series.items():
        expected = brute_force(rows, spec)
        if expected is None:
            assert f"STORE_{k}" not in got
            continue
        coef, sigma = expected
        r = got[f"STORE_{k}"]
        assert r.n_obs == len(rows)
        assert np.allclose(r.coef, coef, rtol=1e-7, atol=1e-7)
        assert r.sigma == pytest.approx(sigma, rel=1e-7)


def test_no_model_for_short_or_singular_series(spark):
    short = _series(27, 3)  # spec 1 fits 14 terms on a span under a year, so 27 days < 2p
    no_promo = [(d, u, 0, h) for d, u, _, h in _series(120, 4)]
    grid = spark.createDataFrame([(8, "additive", 4, 3, 3, 0.0), (1, "additive", 4, 3, 3, 0.1)], SPEC_GRID)
    panel = _panel(spark, {1: short, 2: no_promo})
    ridge0 = {r.store_id for r in fit_models(panel, grid, spec_id=8).collect()}
    ridged = {r.store_id for r in fit_models(panel, grid, spec_id=1).collect()}
    assert ridge0 == set()
    assert ridged == {"STORE_2"}


def test_fit_ignores_days_after_cutoff(spark):
    rows = _series(300, 5)
    changed = rows[:250] + [(d, u + 500, p, h) for d, u, p, h in rows[250:]]
    grid = spark.createDataFrame([SPECS[0]], SPEC_GRID)
    cutoff = str(rows[249][0])
    a = fit_models(_panel(spark, {1: rows}), grid, cutoff=cutoff).collect()[0]
    b = fit_models(_panel(spark, {1: changed}), grid, cutoff=cutoff).collect()[0]
    assert a.coef == b.coef and a.train_end == rows[249][0]


def test_latest_usable_model_skips_broken_rows(spark):
    good = [0.1] * 20
    d = datetime.date
    rows = [
        (1, "S", "T", 1, 1, d(2025, 1, 1), d(2024, 1, 1), d(2024, 12, 31), 300, good, 1.0),
        (2, "S", "T", 1, 3, d(2025, 2, 1), d(2024, 1, 1), d(2025, 1, 31), 300, good[:19] + [float("nan")], 1.0),
        (3, "S", "T", 1, 2, d(2025, 3, 1), d(2024, 1, 1), d(2025, 2, 28), 300, good, None),
        (4, "S", "T", 1, 2, d(2025, 1, 15), d(2024, 1, 1), d(2025, 1, 14), 300, good, 2.0),
        (5, "S", "U", 1, 1, d(2025, 1, 1), d(2024, 1, 1), d(2024, 1, 1), 300, good, 1.0),
        (6, "S", "V", 1, 1, d(2025, 1, 1), d(2024, 1, 1), d(2024, 6, 1), 300, None, 1.0),
    ]
    got = latest_usable_models(spark.createDataFrame(rows, MODEL_VERSIONS)).collect()
    assert [(r.store_id, r.model_id) for r in got] == [("T", 4)]
