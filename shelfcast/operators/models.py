"""Per-series trend-plus-seasonality models: registry resolution, fitting and prediction.

Fitting is ridge regression on the 20 design terms of ``shelfcast.functions.terms``:
``(X'X + ridge*D) beta = X'y`` with D the identity zeroed for the intercept.

Scale notes
-----------
Spark gathers the training days of each series into one row of arrays, at most one entry a day. Tasks then
multiply the terms of a series as one small matrix and solve the systems of many series at once, so no day is a
row in Python and no sum of products is shuffled. Fits that end on different days (the folds of a backtest) and
all specifications use the same row, so tuning shuffles each series once.
"""

from __future__ import annotations

import math
from typing import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

import shelfcast
from shelfcast.functions.columns import SERIES_KEYS, strip_ws
from shelfcast.functions.terms import (FOURIER_ORDERS, HINGE_POINTS, HOLIDAY_SLOT, N_TERMS, PROMO_SLOT, WEEK_DAYS, WEEKLY_SLOTS, YEAR_DAYS,
                                       Z90, dot, fitted_slots, from_scale, term_columns)
from shelfcast.operators.ingest import NO_DATE
from shelfcast.sources.history_table import path_exists

# The solver runs in Python workers; ship this package's functions with the task so the
# workers need not have the package on their path.
cloudpickle.register_pickle_by_value(shelfcast)

STORED_MODEL_SCHEMA = ("sku_id string, store_id string, spec_id int, train_start date, train_end date, n_obs bigint, "
                       "coef array<double>, sigma double")
MODEL_COLUMNS = ["model_id", "sku_id", "store_id", "spec_id", "version", "trained_on", "train_start",
                 "train_end", "n_obs", "coef", "sigma"]

DAY_FIELDS = ["day", "units_sold", "is_promotion", "is_holiday"]
HINGES = np.array(HINGE_POINTS)
SETS_AT_ONCE = 250  # bounds the memory of a task
MATRICES_AT_ONCE = 16  # few enough to stay in a core's cache


def _is_finite(c):
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def usable_models(model_versions: DataFrame) -> DataFrame:
    """Registry rows whose coefficients and sigma can produce a forecast."""
    coef_ok = (F.size("coef") == N_TERMS) & F.forall("coef", _is_finite)
    ok = F.coalesce(coef_ok, F.lit(False)) & _is_finite(F.col("sigma")) & (F.col("train_end") > F.col("train_start"))
    return model_versions.where(ok)


def latest_usable_models(model_versions: DataFrame) -> DataFrame:
    """The usable model of highest version per series (ties: latest trained_on, then highest model_id).

    One grouped ``max`` over a struct ordered by (version, trained_on, model_id), so the choice
    is made with a partial aggregate before the shuffle.
    """
    rest = [c for c in MODEL_COLUMNS if c not in ("version", "trained_on", "model_id", "sku_id", "store_id")]
    best = (usable_models(model_versions).groupBy(*SERIES_KEYS)
            .agg(F.max(F.struct("version", "trained_on", "model_id", *rest)).alias("m")))
    return best.select(*[F.col("m").getField(c).alias(c) if c not in SERIES_KEYS else F.col(c)
                         for c in MODEL_COLUMNS])


def spec_modes(spec_grid: DataFrame) -> DataFrame:
    """spec_grid with a boolean ``multiplicative`` flag (the grid is small and fixed: 8 specs)."""
    return spec_grid.select("spec_id", (F.lower(strip_ws("mode")) == "multiplicative").alias("multiplicative"),
                            "changepoints", "weekly_order", "yearly_order", "ridge")


def with_mode(models: DataFrame, spec_grid: DataFrame) -> DataFrame:
    """Attach each model's mode; models of unknown specs count as additive."""
    modes = spec_modes(spec_grid).select("spec_id", "multiplicative")
    return models.join(modes, "spec_id", "left").withColumn(
        "multiplicative", F.coalesce(F.col("multiplicative"), F.lit(False)))


def add_prediction(df: DataFrame, promo="is_promotion", holiday="is_holiday") -> DataFrame:
    """Add ``lp`` (linear predictor), ``yhat``, ``yhat_lower``, ``yhat_upper`` for rows that carry a model.

    Expects date, train_start, train_end, coef, sigma and multiplicative columns.
    """
    terms = term_columns("date", "train_start", "train_end", promo, holiday)
    lp = dot("coef", terms)
    mult = F.col("multiplicative")
    half = F.lit(Z90) * F.col("sigma")
    return (df.withColumn("lp", lp)
            .withColumn("yhat", from_scale(F.col("lp"), mult))
            .withColumn("yhat_lower", from_scale(F.col("lp") - half, mult))
            .withColumn("yhat_upper", from_scale(F.col("lp") + half, mult)))


# ---------------------------------------------------------------------------------------
# Fitting


def training_sets(train: DataFrame, group_cols: list[str], framed: bool = False) -> DataFrame:
    """One row per group with its training days in arrays, its first day and the last day of each fit (``ends``).

    ``train`` carries group_cols, date, units_sold, is_promotion, is_holiday. Unless ``framed`` (train_start and train_end
    already given per row), there is one fit, from the group's first to its last training day.
    """
    known = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
    day = F.struct(F.coalesce(F.unix_date("date"), F.lit(NO_DATE)).alias("day"), known("units_sold"), known("is_promotion"), known("is_holiday"))
    span = ["train_start", "train_end"] if framed else []
    ends = [] if framed else [F.min("date").alias("train_start"), F.max("date").alias("train_end")]
    sets = train.groupBy(*group_cols, *span).agg(F.collect_list(day).alias("d"), *ends).where("train_start is not null and train_end is not null")
    return sets.select(*group_cols, *[F.col(f"d.{c}").alias(c) for c in DAY_FIELDS], F.unix_date("train_start").alias("start"),
                       F.array(F.unix_date("train_end")).alias("ends"))


def _waves(day: np.ndarray) -> np.ndarray:
    """The 12 weekly and yearly terms of each day."""
    first, last = int(day.min()), int(day.max())
    if last - first < len(day):  # the days repeat, so each is computed once
        return _waves_of(np.arange(first, last + 1))[day - first]
    return _waves_of(day)


def _waves_of(day: np.ndarray) -> np.ndarray:
    angles = [2.0 * math.pi * k / period * day for period in (WEEK_DAYS, YEAR_DAYS) for k in range(1, FOURIER_ORDERS + 1)]
    return np.stack([wave(angle) for angle in angles for wave in (np.sin, np.cos)], axis=1)


def normal_equations(sets: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """The fits of some ``training_sets`` (row, window, first, last, n_obs) and the products of their terms and targets.

    A fit's matrix holds X'X of the 20 terms, and in its last two rows and columns the units and log1p(units).
    """
    parts = [_products(sets.iloc[at:at + MATRICES_AT_ONCE], at) for at in range(0, len(sets), MATRICES_AT_ONCE)]
    fits = [fit for found, _ in parts for fit in found]
    products = np.array([product for _, found in parts for product in found]).reshape(-1, N_TERMS + 2, N_TERMS + 2)
    return pd.DataFrame(fits, columns=["row", "window", "first", "last", "n_obs"]), products


def _products(sets: pd.DataFrame, first_row: int) -> tuple[list[tuple[int, ...]], list[np.ndarray]]:
    sizes = sets["day"].map(len).to_numpy()
    day, units, promo, holiday = (np.concatenate(sets[c].to_list()) for c in DAY_FIELDS)
    order = np.lexsort((day, np.repeat(np.arange(len(sets)), sizes)))
    day = day[order].astype(np.int64)
    x = np.empty((len(day), N_TERMS + 2))
    x[:, 0] = 1.0
    x[:, WEEKLY_SLOTS[0]:PROMO_SLOT] = _waves(day)
    x[:, PROMO_SLOT], x[:, HOLIDAY_SLOT], x[:, N_TERMS] = promo[order], holiday[order], units[order]
    x[:, N_TERMS + 1] = np.log1p(x[:, N_TERMS])
    undated = day == NO_DATE  # such rows count in the terms that need no date
    x[undated, WEEKLY_SLOTS[0]:PROMO_SLOT] = 0.0
    fits, products = [], []
    for row, (to, size, start, ends) in enumerate(zip(np.cumsum(sizes), sizes, sets["start"], sets["ends"]), first_row):
        days = day[to - size:to]
        for window, end in enumerate(ends):
            n = int(np.searchsorted(days, end, "right"))
            if n == 0 or end <= start:
                continue
            used, tau = x[to - size:to - size + n], (days[:n] - start) / (end - start)
            used[:, 1] = tau
            np.maximum(tau[:, None] - HINGES, 0.0, out=used[:, 2:6])
            if days[0] == NO_DATE:
                used[undated[to - size:to - size + n], 1:6] = 0.0
            fits.append((row, window, start, end, n))
            products.append(used.T @ used)
    return fits, products


def residual_sums(day: np.ndarray, units: np.ndarray, promo: np.ndarray, holiday: np.ndarray,
                  models: np.ndarray) -> Iterator[tuple[int, float, float, float]]:
    """For each model of a series, the sums of r(d) r(d-1) and r(d-1)^2 over its training days, and the last day's residual.

    A row of ``models`` has a number that is given back, the model's first, last and last compared day, whether it is
    multiplicative, and its coefficients.
    """
    order = np.argsort(day)
    day = day[order].astype(np.int64)
    x = np.ones((len(day), N_TERMS))
    x[:, WEEKLY_SLOTS[0]:PROMO_SLOT] = _waves(day)
    x[:, PROMO_SLOT], x[:, HOLIDAY_SLOT] = promo[order], holiday[order]
    for number, start, end, until, multiplicative, *coef in models:
        used = slice(*np.searchsorted(day, [start, until + 1]))
        x[used, 1] = (day[used] - start) / (end - start)
        x[used, 2:6] = np.maximum(x[used, 1:2] - HINGES, 0.0)
        fitted = x[used] @ coef
        residual = units[order[used]] - (np.expm1(fitted) if multiplicative else fitted)
        before, after = residual[:-1], residual[1:]
        next_day = np.diff(day[used]) == 1
        last = residual[-1] if len(residual) and day[used][-1] == until else 0.0
        yield int(number), float(before[next_day] @ after[next_day]), float(before[next_day] @ before[next_day]), float(last)


def _full_rank(a: np.ndarray) -> np.ndarray:
    """Which of the matrices have full rank; only those that are close to singular need their singular values."""
    size = a.shape[1]
    try:
        condition = np.linalg.norm(a, axis=(1, 2)) * np.linalg.norm(np.linalg.inv(a), axis=(1, 2))
        full = condition * size * np.finfo(float).eps < 0.01
    except np.linalg.LinAlgError:  # at least one is singular
        full = np.zeros(len(a), dtype=bool)
    if not full.all():
        full[~full] = np.linalg.matrix_rank(a[~full]) == size
    return full


def solve_fits(fits: pd.DataFrame, products: np.ndarray, multiplicative: bool, changepoints: int, weekly_order: int,
               yearly_order: int, ridge: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The fits that one specification defines a model for (their places), with their coefficients and sigmas.

    No model when there are fewer than 2p training days, the minimiser is not unique
    (singular penalised system) or any value is not finite.
    """
    target = N_TERMS + int(multiplicative)
    coef, sigma = np.full((len(fits), N_TERMS), np.nan), np.full(len(fits), np.nan)
    n_obs, whole_year = fits["n_obs"].to_numpy(), (fits["last"] - fits["first"]).to_numpy() >= 364
    for yearly in (False, True):
        slots = fitted_slots(changepoints, weekly_order, yearly_order, yearly)
        p = len(slots)
        at = np.flatnonzero((whole_year == yearly) & (n_obs >= 2 * p))
        a, b = products[np.ix_(at, slots, slots)], products[np.ix_(at, slots, [target])]
        penalised = a + np.diag([0.0] + [ridge] * (p - 1))  # the intercept is not penalised
        usable = np.isfinite(penalised).all(axis=(1, 2)) & np.isfinite(b).all(axis=(1, 2))
        usable[usable] = _full_rank(penalised[usable])
        at, a, b = at[usable], a[usable], b[usable]
        beta = np.linalg.solve(penalised[usable], b)
        sse = products[at, target, target] + (beta * (a @ beta - 2.0 * b)).sum(axis=(1, 2))
        coef[at] = 0.0
        coef[at[:, None], slots] = beta[:, :, 0]
        sigma[at] = np.sqrt(np.maximum(sse, 0.0) / (n_obs[at] - p))
    found = np.flatnonzero(np.isfinite(coef).all(axis=1) & np.isfinite(sigma))
    return found, coef[found], sigma[found]


def _solver(key_cols: list[str], expand: Callable[[pd.DataFrame], pd.DataFrame] | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for at in range(0, len(pdf), SETS_AT_ONCE):
                sets = pdf.iloc[at:at + SETS_AT_ONCE]
                specs = np.reshape(sets["specs"].iloc[0], (-1, 6))
                sets = expand(sets) if expand else sets
                if not len(sets):
                    continue
                fits, products = normal_equations(sets)
                for spec_id, multiplicative, changepoints, weekly_order, yearly_order, ridge in specs:
                    mine = np.arange(len(fits))
                    if "chosen_spec" in sets:
                        mine = np.flatnonzero(sets["chosen_spec"].to_numpy()[fits["row"]] == spec_id)
                    found, coef, sigma = solve_fits(fits.iloc[mine], products[mine], bool(multiplicative), int(changepoints),
                                                    int(weekly_order), int(yearly_order), ridge)
                    if not len(found):
                        continue
                    models = fits.iloc[mine[found]]
                    out = sets[key_cols].iloc[models["row"]].reset_index(drop=True)
                    yield out.assign(spec_id=int(spec_id), coef=list(coef), sigma=sigma,
                                     **{c: models[c].to_numpy() for c in ("window", "first", "last", "n_obs")})
    return run


def fit_sets(sets: DataFrame, specs: DataFrame, group_cols: list[str], spec_choice: DataFrame | None = None,
             expand: Callable[[pd.DataFrame], pd.DataFrame] | None = None, expanded_cols: str = "") -> DataFrame:
    """Solve every fit of the ``training_sets`` for each spec of the grid; ``window`` is a fit's place in ``ends``.

    With ``spec_choice`` (group keys and spec_id), each group is solved only for its chosen spec. ``expand`` makes the
    training sets from other rows per group, with the further key columns that ``expanded_cols`` declares.
    """
    number = lambda c: F.col(c).cast("double")
    settings = [F.coalesce(number("multiplicative"), F.lit(0.0)), *map(number, ("changepoints", "weekly_order", "yearly_order", "ridge"))]
    grid = spec_modes(specs).agg(F.flatten(F.collect_list(F.array(number("spec_id"), *settings))).alias("specs"))
    if spec_choice is not None:
        sets = sets.join(spec_choice.select(*group_cols, F.col("spec_id").alias("chosen_spec")), group_cols)
    keys = T.StructType([*sets.select(*group_cols).schema.fields, *T.StructType.fromDDL(expanded_cols).fields] if expanded_cols
                        else sets.select(*group_cols).schema.fields)
    solved = T.StructType.fromDDL("spec_id int, window int, first int, last int, n_obs bigint, coef array<double>, sigma double")
    models = sets.crossJoin(F.broadcast(grid)).mapInPandas(_solver(keys.names, expand), T.StructType(keys.fields + solved.fields))
    return models.select(*keys.names, "spec_id", F.date_from_unix_date("first").alias("train_start"),
                         F.date_from_unix_date("last").alias("train_end"), "n_obs", "coef", "sigma", "window")


def fit_days(train: DataFrame, specs: DataFrame, group_cols: list[str], spec_choice: DataFrame | None = None, framed: bool = False) -> DataFrame:
    """One model for each group of training days and each spec of the grid (or the group's chosen one)."""
    return fit_sets(training_sets(train, group_cols, framed), specs, group_cols, spec_choice).drop("window")


def training_rows(panel: DataFrame, cutoff=None) -> DataFrame:
    """Panel days up to the cutoff (a date literal, a column, or None for all days)."""
    base = panel.select(*SERIES_KEYS, "date", "units_sold", "is_promotion", "is_holiday")
    if cutoff is None:
        return base
    c = F.lit(cutoff).cast("date") if isinstance(cutoff, str) else cutoff
    return base.where(F.col("date") <= c)


def fit_models(panel: DataFrame, spec_grid: DataFrame, spec_id: int = 1, cutoff=None) -> DataFrame:
    """One model row per series fitted with one specification on its panel days up to cutoff.

    The default cutoff is the panel's greatest date, which every panel day satisfies, so no
    filter (and no global maximum) is needed then.
    """
    train = training_rows(panel, cutoff)
    fitted = fit_days(train, spec_grid.where(F.col("spec_id") == F.lit(spec_id)), SERIES_KEYS)
    return fitted.select(*SERIES_KEYS, "spec_id", "train_start", "train_end", "n_obs", "coef", "sigma")


def read_models(spark: SparkSession, path: str) -> DataFrame:
    """The models that ``write_models`` stored; none if there is no such table yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORED_MODEL_SCHEMA)
    return spark.read.schema(STORED_MODEL_SCHEMA).parquet(path).select(*SERIES_KEYS, "spec_id", "train_start", "train_end", "n_obs", "coef", "sigma")


def write_models(models: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store fitted models as a table keyed by series and spec (partitioned by spec, sorted by series)."""
    (models.repartition("spec_id", *SERIES_KEYS).sortWithinPartitions("spec_id", *SERIES_KEYS)
     .write.mode(mode).partitionBy("spec_id").parquet(path))


def fitted_lifts(sales: DataFrame, spec: DataFrame) -> DataFrame:
    """Per series, its days and the factors that a multiplicative ``spec`` finds for promotion and holiday days.

    ``sales`` has one row for each day of each series, as a generated table or a dense panel does.
    """
    models = fit_days(training_rows(sales), spec, SERIES_KEYS)
    return models.select(*SERIES_KEYS, F.col("n_obs").alias("days"), F.exp(F.col("coef")[PROMO_SLOT]).alias("promo_lift"),
                         F.exp(F.col("coef")[HOLIDAY_SLOT]).alias("holiday_lift"))
