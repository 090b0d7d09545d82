"""Jobs over the model registry and the forecast requests."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import SERIES_KEYS
from shelfcast.functions.terms import HINGE_POINTS, WEEK_DAYS, YEAR_DAYS, Z90
from shelfcast.operators import forecast as fc
from shelfcast.operators.catalog import clean_catalog, with_category
from shelfcast.operators.inventory import coefficient_drift, coverage_by_category, model_inventory as inventory
from shelfcast.operators.inventory import staleness
from shelfcast.operators.models import MODEL_COLUMNS, add_prediction, latest_usable_models
from shelfcast.operators.requests import label_requests, rejected_requests, write_request_batch
from shelfcast.plans import common
from shelfcast.plans.reports import CLEAN_CATALOG_CTE
from shelfcast.plans.sales import CLEAN_SALES_CTE, DENSE_PANEL_CTE
from shelfcast.session import work_dir
from shelfcast.sources import sales_csv
from shelfcast.sources.tables import read_table, stored

AS_OF = "2026-01-01"

# The newest usable model per series, in SQL.
LATEST_MODELS_CTE = r"""
usable_models AS (
  SELECT * FROM model_versions
  WHERE len(coef) = 20
    AND len(list_filter(coef, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
    AND sigma IS NOT NULL AND NOT isnan(sigma) AND NOT isinf(sigma)
    AND train_end > train_start
),
latest_models AS (
  SELECT model_id, sku_id, store_id, spec_id, version, trained_on, train_start, train_end, n_obs, coef, sigma
  FROM (SELECT *, row_number() OVER (PARTITION BY sku_id, store_id
                                     ORDER BY version DESC, trained_on DESC, model_id DESC) AS rk
        FROM usable_models) WHERE rk = 1
)"""

LOAD_MODEL_VERSIONS_SQL = f"WITH {LATEST_MODELS_CTE}\nSELECT * FROM latest_models"

MODEL_INVENTORY_SQL = f"""WITH {LATEST_MODELS_CTE}
SELECT sku_id || '__' || store_id AS series_key, version,
       (SELECT count(*) FROM latest_models)::BIGINT AS total,
       (SELECT count(DISTINCT sku_id) FROM latest_models)::BIGINT AS skus_covered
FROM latest_models"""

PARSE_FIT_METRICS_SQL = r"""
WITH latest AS (
  SELECT series_key, metrics_json, recorded_at,
         row_number() OVER (PARTITION BY series_key ORDER BY recorded_at DESC, metrics_json DESC) AS rk
  FROM fit_metrics
)
SELECT series_key,
       CASE WHEN json_valid(metrics_json) AND json_type(metrics_json) = 'OBJECT'
                 AND json_type(metrics_json, '$.mape') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(json_extract(metrics_json, '$.mape') AS DOUBLE) END AS mape,
       recorded_at
FROM latest WHERE rk = 1"""

REQUESTS_CTE = r"""
norm_requests AS (
  SELECT request_id, upper(regexp_replace(sku_id, '^\s+|\s+$', '', 'g')) AS sku_id,
         upper(regexp_replace(store_id, '^\s+|\s+$', '', 'g')) AS store_id,
         coalesce(horizon_days, 14) AS horizon_days, requested_at
  FROM forecast_requests
),
accepted_requests AS (
  SELECT sku_id, store_id, horizon_days, sku_id || '__' || store_id AS series_key,
         count(*)::BIGINT AS n_requests, min(requested_at) AS first_requested_at
  FROM norm_requests
  WHERE sku_id IS NOT NULL AND sku_id <> '' AND store_id IS NOT NULL AND store_id <> '' AND horizon_days >= 1
  GROUP BY sku_id, store_id, horizon_days
)"""

FORECAST_REQUEST_REJECTIONS_SQL = r"""
WITH n AS (
  SELECT *, regexp_replace(sku_id, '^\s+|\s+$', '', 'g') AS s, regexp_replace(store_id, '^\s+|\s+$', '', 'g') AS st FROM forecast_requests
), r AS (
  SELECT *, CASE WHEN s IS NULL OR s = '' OR st IS NULL OR st = '' THEN 'missing_key' WHEN horizon_days < 1 THEN 'bad_horizon' END AS reason FROM n
)
SELECT request_id, sku_id, store_id, horizon_days, requested_at, reason FROM r WHERE reason IS NOT NULL"""

NORMALIZE_REQUESTS_SQL = f"WITH {REQUESTS_CTE}\nSELECT * FROM accepted_requests"

MODEL_COEFFICIENT_DRIFT_SQL = f"""WITH {LATEST_MODELS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sku_id, store_id
                               ORDER BY version DESC, trained_on DESC, model_id DESC) AS rk
  FROM usable_models
)
SELECT n.sku_id, n.store_id, n.version AS version_new, o.version AS version_old,
       (n.trained_on - o.trained_on)::INTEGER AS days_between,
       n.coef[1] - o.coef[1] AS intercept_change, n.coef[19] - o.coef[19] AS promo_change,
       n.coef[20] - o.coef[20] AS holiday_change,
       list_max(list_transform(range(1, 21), lambda i: abs(n.coef[i] - o.coef[i]))) AS max_abs_change,
       CASE WHEN n.spec_id = o.spec_id THEN 1 ELSE 0 END AS same_spec
FROM ranked n JOIN ranked o ON n.sku_id = o.sku_id AND n.store_id = o.store_id AND n.rk = 1 AND o.rk = 2"""


def _terms_sql(d: str, ts: str, te: str, promo: str, hol: str) -> list[str]:
    """The 20 model terms as SQL expressions (same constants as the column expressions)."""
    tau = f"(({d} - {ts})::DOUBLE / ({te} - {ts})::DOUBLE)"
    e = f"(({d} - DATE '1970-01-01')::DOUBLE)"
    out = ["1.0", tau] + [f"greatest(0.0, {tau} - {c!r})" for c in HINGE_POINTS]
    for period in (WEEK_DAYS, YEAR_DAYS):
        for k in range(1, 4):
            angle = f"({2.0 * math.pi * k / period!r} * {e})"
            out += [f"sin({angle})", f"cos({angle})"]
    return out + [f"{promo}::DOUBLE", f"{hol}::DOUBLE"]


def _dot_sql(coef: str, terms: list[str], slots=range(20)) -> str:
    return " + ".join(f"{coef}[{i + 1}] * {terms[i]}" for i in slots)


_MODE_CTE = """
modes AS (SELECT spec_id, lower(regexp_replace(mode, '^\\s+|\\s+$', '', 'g')) = 'multiplicative' AS mult
          FROM spec_grid),
current_models AS (
  SELECT m.*, coalesce(s.mult, false) AS mult FROM latest_models m LEFT JOIN modes s USING (spec_id)
)"""

_HOL = "(CASE WHEN month({d}) = 12 AND day({d}) >= 20 THEN 1 ELSE 0 END)"
_FUTURE_TERMS = _terms_sql("f.date", "f.train_start", "f.train_end", "0", _HOL.format(d="f.date"))

DECOMPOSE_FORECAST_SQL = f"""WITH {LATEST_MODELS_CTE},{_MODE_CTE},
f AS (
  SELECT *, train_end + s.step::INTEGER AS date FROM current_models, range(1, 31) AS s(step)
),
p AS (
  SELECT sku_id, store_id, step::INTEGER AS step, date,
         {_dot_sql("coef", _FUTURE_TERMS, range(0, 6))} AS trend,
         {_dot_sql("coef", _FUTURE_TERMS, range(6, 12))} AS weekly,
         {_dot_sql("coef", _FUTURE_TERMS, range(12, 18))} AS yearly,
         {_dot_sql("coef", _FUTURE_TERMS, range(18, 20))} AS regressors, mult
  FROM f
)
SELECT sku_id, store_id, step, date, trend, weekly, yearly, regressors,
       trend + weekly + yearly + regressors AS total,
       CASE WHEN mult THEN exp(trend + weekly + yearly + regressors) - 1
            ELSE trend + weekly + yearly + regressors END AS forecast
FROM p"""

_PANEL_TERMS = _terms_sql("p.date", "m.train_start", "m.train_end", "coalesce(p.is_promotion, 0)", "p.is_holiday")

MODEL_FITTED_VALUES_SQL = f"""WITH {CLEAN_SALES_CTE},
{DENSE_PANEL_CTE},
{LATEST_MODELS_CTE},{_MODE_CTE},
j AS (
  SELECT p.sku_id, p.store_id, p.date, p.units_sold, m.mult, m.sigma, {_dot_sql("m.coef", _PANEL_TERMS)} AS lp
  FROM dense_panel p JOIN current_models m ON m.sku_id = p.sku_id AND m.store_id = p.store_id
  WHERE p.date BETWEEN m.train_start AND m.train_end
)
SELECT sku_id, store_id, date, units_sold AS actual,
       CASE WHEN mult THEN exp(lp) - 1 ELSE lp END AS yhat,
       CASE WHEN mult THEN exp(lp - {Z90!r} * sigma) - 1 ELSE lp - {Z90!r} * sigma END AS yhat_lower,
       CASE WHEN mult THEN exp(lp + {Z90!r} * sigma) - 1 ELSE lp + {Z90!r} * sigma END AS yhat_upper,
       units_sold - CASE WHEN mult THEN exp(lp) - 1 ELSE lp END AS residual
FROM j"""


def _draw_sql(purpose: str) -> str:
    """The keyed uniform draw of the fallback noise, in SQL."""
    key = (f"concat_ws('|', '42', '{purpose}', sku_id, store_id, horizon_days::VARCHAR, step::VARCHAR)")
    return f"((('0x' || substr(md5({key}), 1, 12))::BIGINT)::DOUBLE + 0.5) / {float(2 ** 48)!r}"


_FALLBACK_POINT = (f"greatest(0, trunc(100.0 * (1.0 + 0.05 * sin((step - 1)::DOUBLE)) + 5.0 * "
                   f"(sqrt(-2.0 * ln({_draw_sql('fallback:u1')})) * cos({2.0 * math.pi!r} * {_draw_sql('fallback:u2')}))))"
                   f"::BIGINT")

FALLBACK_FORECAST_SQL = f"""WITH {REQUESTS_CTE},
f AS (
  SELECT sku_id, store_id, horizon_days, s.step::INTEGER AS step FROM accepted_requests,
         LATERAL range(1, horizon_days + 1) AS s(step)
),
p AS (SELECT *, {_FALLBACK_POINT} AS point FROM f)
SELECT sku_id, store_id, horizon_days, step, DATE '{AS_OF}' + step AS date, point AS predicted_units,
       trunc(0.83::DOUBLE * point)::BIGINT AS lower_ci, trunc(1.17::DOUBLE * point)::BIGINT AS upper_ci,
       12.5::DOUBLE AS mape_historical
FROM p"""

_REQ_TERMS = _terms_sql("f.date", "f.train_start", "f.train_end", "0", _HOL.format(d="f.date"))
_Z = f"{Z90!r} * f.sigma"


def _units_sql(x: str) -> str:
    return f"greatest(0, trunc({x}))::BIGINT"


def _scale_sql(x: str) -> str:
    return f"(CASE WHEN f.mult THEN exp({x}) - 1 ELSE {x} END)"


FORECAST_BATCH_SQL = f"""WITH {REQUESTS_CTE},
{LATEST_MODELS_CTE},{_MODE_CTE},
latest_metrics AS (
  SELECT series_key,
         CASE WHEN json_valid(metrics_json) AND json_type(metrics_json) = 'OBJECT'
                   AND json_type(metrics_json, '$.mape') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN CAST(json_extract(metrics_json, '$.mape') AS DOUBLE) END AS mape
  FROM (SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY recorded_at DESC, metrics_json DESC) AS rk
        FROM fit_metrics) WHERE rk = 1
),
f AS (
  SELECT a.sku_id, a.store_id, a.horizon_days, s.step::INTEGER AS step, m.train_start, m.train_end, m.coef,
         m.sigma, m.mult, m.sku_id IS NOT NULL AS has_model, x.mape,
         CASE WHEN m.sku_id IS NOT NULL THEN m.train_end + s.step::INTEGER
              ELSE DATE '{AS_OF}' + s.step::INTEGER END AS date
  FROM accepted_requests a LEFT JOIN current_models m USING (sku_id, store_id)
  LEFT JOIN latest_metrics x ON x.series_key = a.series_key,
  LATERAL range(1, a.horizon_days + 1) AS s(step)
),
g AS (SELECT *, {_dot_sql("f.coef", _REQ_TERMS)} AS lp, {_FALLBACK_POINT} AS fb FROM f)
SELECT sku_id, store_id, horizon_days, step, date,
       CASE WHEN has_model THEN {_units_sql(_scale_sql("lp"))} ELSE fb END AS predicted_units,
       CASE WHEN has_model THEN {_units_sql(_scale_sql(f"lp - {_Z}"))} ELSE trunc(0.83::DOUBLE * fb)::BIGINT END
         AS lower_ci,
       CASE WHEN has_model THEN {_units_sql(_scale_sql(f"lp + {_Z}"))} ELSE trunc(1.17::DOUBLE * fb)::BIGINT END
         AS upper_ci,
       CASE WHEN has_model THEN coalesce(mape, 12.5) ELSE 12.5 END AS mape_historical,
       CASE WHEN has_model THEN 'trend_seasonal' ELSE 'fallback' END AS model
FROM g f"""

MODEL_STALENESS_REPORT_SQL = f"""WITH {CLEAN_SALES_CTE},
{LATEST_MODELS_CTE},
spans AS (SELECT sku_id, store_id, min(date) AS d0, max(date) AS d1 FROM clean_sales GROUP BY ALL)
SELECT s.sku_id, s.store_id, s.d1 AS last_sale_date, m.version, m.trained_on,
       (DATE '{AS_OF}' - m.trained_on)::INTEGER AS days_since_training,
       (CASE WHEN m.train_end IS NULL THEN s.d1 - s.d0 + 1 ELSE greatest(0, s.d1 - m.train_end) END)::INTEGER
         AS unseen_days,
       CASE WHEN m.trained_on IS NULL THEN 'missing' WHEN DATE '{AS_OF}' - m.trained_on >= 7 THEN 'stale'
            ELSE 'fresh' END AS status
FROM spans s LEFT JOIN latest_models m USING (sku_id, store_id)"""

MODEL_COVERAGE_BY_CATEGORY_SQL = f"""WITH {CLEAN_SALES_CTE},
{LATEST_MODELS_CTE},
{CLEAN_CATALOG_CTE},
series AS (
  SELECT DISTINCT c.sku_id, c.store_id, coalesce(k.category, 'Unknown') AS category,
         m.sku_id IS NOT NULL AS modelled
  FROM (SELECT DISTINCT sku_id, store_id FROM clean_sales) c
  LEFT JOIN latest_models m USING (sku_id, store_id)
  LEFT JOIN clean_catalog k ON k.sku_id = c.sku_id
)
SELECT category, count(*)::BIGINT AS series_sold, count(*) FILTER (WHERE modelled)::BIGINT AS series_modelled,
       count(DISTINCT sku_id)::BIGINT AS skus_sold,
       count(DISTINCT sku_id) FILTER (WHERE modelled)::BIGINT AS skus_modelled,
       (count(*) FILTER (WHERE modelled))::DOUBLE / count(*) AS share
FROM series GROUP BY category"""

REQUEST_ROUTING_REPORT_SQL = f"""WITH {REQUESTS_CTE},
{LATEST_MODELS_CTE},
r AS (
  SELECT n.*, CASE WHEN n.sku_id IS NULL OR n.sku_id = '' OR n.store_id IS NULL OR n.store_id = ''
                        OR n.horizon_days < 1 THEN 'rejected'
                   WHEN m.sku_id IS NOT NULL THEN 'model' ELSE 'fallback' END AS route
  FROM norm_requests n LEFT JOIN latest_models m ON m.sku_id = n.sku_id AND m.store_id = n.store_id
)
SELECT CASE WHEN store_id = '' THEN NULL ELSE store_id END AS store_id, route, count(*)::BIGINT AS requests,
       count(DISTINCT CASE WHEN route <> 'rejected' THEN (sku_id, store_id, horizon_days) END)::BIGINT
         AS distinct_requests
FROM r GROUP BY ALL"""


def load_model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest usable model of each series."""
    return latest_usable_models(common.registry(spark, tables_dir)).select(*MODEL_COLUMNS)


def parse_fit_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One historical MAPE per series key, from its latest metrics record."""
    return common.metrics(spark, tables_dir)


def normalize_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted forecast requests, identical ones collapsed; these and the rejected ones are written side by side."""
    root = work_dir(spark, "normalize_requests")
    write_request_batch(read_table(spark, tables_dir, "forecast_requests"), f"{root}/accepted", f"{root}/rejected")
    return spark.read.schema(common.accepted_requests(spark, tables_dir).schema).parquet(f"{root}/accepted")


def forecast_request_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected forecast requests, as delivered, with the reason; written as a table and read back."""
    rejected = rejected_requests(read_table(spark, tables_dir, "forecast_requests"))
    return stored(rejected.withColumnRenamed("reject_reason", "reason"), "forecast_request_rejections")


def fallback_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fallback curve for every accepted request."""
    return fc.fallback_forecast(common.accepted_requests(spark, tables_dir), as_of=AS_OF)


def forecast_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted request answered by its model or by the fallback, written as a table by date and read back."""
    path, answers = f"{work_dir(spark, 'forecast_batch')}/forecasts", _answers(spark, tables_dir)
    fc.write_forecasts(answers, path)
    return spark.read.schema(answers.schema).parquet(path).select(*answers.columns)


def _answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.forecast_batch(common.accepted_requests(spark, tables_dir), common.current_models(spark, tables_dir),
                             common.metrics(spark, tables_dir), as_of=AS_OF)


def forecast_response_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One response document per request."""
    return fc.response_documents(_answers(spark, tables_dir))


def decompose_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend, weekly, yearly and regressor parts of each model's next 30 days."""
    return fc.decompose(common.current_models(spark, tables_dir), horizon=30)


def model_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series with a usable model and their count."""
    return inventory(latest_usable_models(common.registry(spark, tables_dir)))


def model_coefficient_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest versus previous usable model per series."""
    return coefficient_drift(common.registry(spark, tables_dir))


def model_staleness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series lacking a usable model or holding one older than their sales."""
    return staleness(common.clean_history(spark, tables_dir),
                     latest_usable_models(common.registry(spark, tables_dir)), AS_OF)


def model_coverage_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold versus modelled series and SKUs per category."""
    cat = clean_catalog(read_table(spark, tables_dir, "product_catalog"))
    return coverage_by_category(common.clean_history(spark, tables_dir),
                                latest_usable_models(common.registry(spark, tables_dir)), cat)


def model_fitted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample fit and 90% bounds of each current model over its training days."""
    return fitted_values(common.panel(spark, tables_dir), common.current_models(spark, tables_dir))


def fitted_values(panel: DataFrame, models: DataFrame) -> DataFrame:
    """Panel days inside each model's training window with yhat, bounds and residual."""
    m = models.select(*SERIES_KEYS, "train_start", "train_end", "coef", "sigma", "multiplicative")
    rows = panel.select(*SERIES_KEYS, "date", "units_sold", "is_promotion", "is_holiday").join(m, SERIES_KEYS)
    rows = rows.where((F.col("date") >= F.col("train_start")) & (F.col("date") <= F.col("train_end")))
    rows = add_prediction(rows)
    return rows.select(*SERIES_KEYS, "date", F.col("units_sold").alias("actual"), "yhat", "yhat_lower", "yhat_upper",
                       (F.col("units_sold") - F.col("yhat")).alias("residual"))


def _longest_model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-branch forecast rows, one request per series (its longest horizon)."""
    req = fc.longest_horizon_requests(common.accepted_requests(spark, tables_dir))
    return fc.model_forecast(req, common.current_models(spark, tables_dir), common.metrics(spark, tables_dir))


def forecast_store_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total model forecast per store and day (longest horizon per series)."""
    rows = _longest_model_rows(spark, tables_dir)
    return rows.groupBy("store_id", "date").agg(
        F.sum("predicted_units").alias("units"), F.sum("lower_ci").alias("lower"), F.sum("upper_ci").alias("upper"),
        F.count(F.lit(1)).alias("series"))


def category_forecast_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total model forecast per catalog category and day."""
    rows = _longest_model_rows(spark, tables_dir)
    cat = clean_catalog(read_table(spark, tables_dir, "product_catalog"))
    rows = with_category(rows, cat)
    return rows.groupBy("category", "date").agg(
        F.sum("predicted_units").alias("units"), F.sum("lower_ci").alias("lower"), F.sum("upper_ci").alias("upper"),
        F.countDistinct("sku_id").alias("skus"), F.countDistinct("store_id").alias("stores"))


def request_routing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw requests per store by route: model, fallback or rejected."""
    labelled = label_requests(read_table(spark, tables_dir, "forecast_requests"))
    has = latest_usable_models(common.registry(spark, tables_dir)).select(*SERIES_KEYS, F.lit(True).alias("_m"))
    j = labelled.join(has, SERIES_KEYS, "left")
    route = (F.when(F.col("reject_reason").isNotNull(), F.lit("rejected"))
             .when(F.col("_m"), F.lit("model")).otherwise(F.lit("fallback")))
    store = F.when(F.col("store_id") == "", F.lit(None).cast("string")).otherwise(F.col("store_id"))
    rows = j.select(store.alias("store_id"), route.alias("route"), "sku_id", "horizon_days",
                    F.col("store_id").alias("_store"))
    req_key = F.when(F.col("route") != "rejected", F.struct("sku_id", "_store", "horizon_days"))
    return rows.groupBy("store_id", "route").agg(F.count(F.lit(1)).alias("requests"),
                                                 F.count_distinct(req_key).alias("distinct_requests"))


def dashboard_kpis(spark: SparkSession, tables_dir: str, horizon: int = 30) -> DataFrame:
    """Per series: mean daily demand over its clean rows and the rounded forecast total."""
    hist = common.clean_history(spark, tables_dir)
    actual = hist.groupBy(*SERIES_KEYS).agg(F.avg("units_sold").alias("avg_daily_demand"),
                                            F.max("date").alias("last_actual_date"))
    detail = fc.forecast_detail(fc.decompose(common.current_models(spark, tables_dir), horizon=horizon))
    # A sum of one-decimal values is itself a one-decimal value; rounding the sum again only
    # removes floating-point noise.
    total = detail.groupBy(*SERIES_KEYS).agg(fc.round1(F.sum("Forecast (units)")).alias("forecast_total"))
    return actual.join(total, SERIES_KEYS).select(*SERIES_KEYS, "avg_daily_demand", "forecast_total",
                                                  "last_actual_date")


def export_forecast_csv(spark: SparkSession, tables_dir: str, horizon: int = 30) -> DataFrame:
    """Write the dashboard's forecast export as CSV (each current model's next days, to one decimal) and read it back."""
    detail = fc.forecast_detail(fc.decompose(common.current_models(spark, tables_dir), horizon=horizon))
    path = work_dir(spark, "export_forecast_csv")
    sales_csv.write_forecast_csv(detail, path)
    return sales_csv.read_forecast_csv(spark, path, detail.schema)
