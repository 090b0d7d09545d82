"""The design terms of the per-series trend-plus-seasonality model.

A model holds 20 coefficients, one per term slot, for a day d:

====  =========================================================
slot  term
====  =========================================================
0     1 (intercept)
1     tau = (d - train_start) / (train_end - train_start)
2-5   max(0, tau - c) for the hinge points c = 0.2, 0.4, 0.6, 0.8
6-11  sin, cos of 2*pi*k*e/7 for k = 1, 2, 3 (e = days since 1970-01-01)
12-17 sin, cos of 2*pi*k*e/365.25 for k = 1, 2, 3
18    is_promotion
19    is_holiday
====  =========================================================

The linear predictor L(d) is the dot product of the coefficients with these terms.
Additive models forecast L; multiplicative models forecast exp(L) - 1.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

N_TERMS = 20
HINGE_POINTS = (0.2, 0.4, 0.6, 0.8)
WEEK_DAYS = 7.0
YEAR_DAYS = 365.25
FOURIER_ORDERS = 3
PROMO_SLOT = 18
HOLIDAY_SLOT = 19

# Upper 95% point of the standard normal: the half width of a 90% interval in sigmas.
Z90 = 1.6448536

TREND_SLOTS = tuple(range(0, 6))
WEEKLY_SLOTS = tuple(range(6, 12))
YEARLY_SLOTS = tuple(range(12, 18))
REGRESSOR_SLOTS = (PROMO_SLOT, HOLIDAY_SLOT)

EPOCH = "1970-01-01"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def term_columns(date, train_start, train_end, is_promotion, is_holiday) -> list[Column]:
    """The 20 term values of a day, as double columns in slot order. An unknown promotion flag counts as none."""
    d = _col(date)
    span = F.datediff(_col(train_end), _col(train_start)).cast("double")
    tau = F.try_divide(F.datediff(d, _col(train_start)).cast("double"), span)
    e = F.datediff(d, F.lit(EPOCH).cast("date")).cast("double")
    terms: list[Column] = [F.lit(1.0), tau]
    terms += [F.greatest(F.lit(0.0), tau - F.lit(c)) for c in HINGE_POINTS]
    for period in (WEEK_DAYS, YEAR_DAYS):
        for k in range(1, FOURIER_ORDERS + 1):
            angle = F.lit(2.0 * math.pi * k / period) * e
            terms += [F.sin(angle), F.cos(angle)]
    terms += [F.coalesce(_col(is_promotion), F.lit(0)).cast("double"), _col(is_holiday).cast("double")]
    return terms


def dot(coef, terms: list[Column], slots=None) -> Column:
    """Sum of coef[i] * term[i] over the given slots (all 20 by default)."""
    c = _col(coef)
    idx = range(N_TERMS) if slots is None else slots
    out = None
    for i in idx:
        part = c.getItem(i) * terms[i]
        out = part if out is None else out + part
    return out


def from_scale(x: Column, multiplicative: Column) -> Column:
    """Map a linear-predictor value to units: exp(x) - 1 for multiplicative models."""
    return F.when(multiplicative, F.expm1(x)).otherwise(x)


def fitted_slots(changepoints: int, weekly_order: int, yearly_order: int, use_yearly: bool) -> list[int]:
    """Term slots a specification fits; the other slots hold 0. Raises ValueError for an order without slots."""
    if max(weekly_order, yearly_order) > FOURIER_ORDERS:
        raise ValueError(f"seasonal orders go up to {FOURIER_ORDERS}, not {max(weekly_order, yearly_order)}")
    slots = [0, 1]
    if changepoints == 4:
        slots += [2, 3, 4, 5]
    slots += [6 + 2 * (k - 1) + j for k in range(1, weekly_order + 1) for j in (0, 1)]
    if use_yearly:
        slots += [12 + 2 * (k - 1) + j for k in range(1, yearly_order + 1) for j in (0, 1)]
    slots += [PROMO_SLOT, HOLIDAY_SLOT]
    return slots
