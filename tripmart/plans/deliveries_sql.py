"""Reference SQL (DuckDB dialect) stating what the jobs over everything delivered return.

Views are named after the source tables; see ``reports_sql`` for the raw rows, the rules and the model.
"""

from __future__ import annotations

from tripmart.plans.reports_sql import _MONEY_COLS, _PASSES, MODEL, _raw_select

_PERIOD = "tpep_pickup_datetime >= TIMESTAMP '2022-01-01' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01'"
_TABLES = (("taxi_trips", False), ("taxi_trips_drift", True), ("taxi_trips_2022", False))
_RAW = "raw AS (" + " UNION ALL ".join(_raw_select(t, drift).replace("(2023|2024)", "(2022|2023|2024)") for t, drift in _TABLES) + ")"


def _beyond(c: str) -> str:
    """Whether an amount, read to 15 digits and rounded to cents, needs more than decimal(8,2)."""
    return f"COALESCE(abs({c}) >= 999999.9949999995, false)"


_KEPT = f"""{_RAW},
judged AS (SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS periodo, {_PERIOD} AND {_PASSES} AS kept,
                  {' OR '.join(_beyond(c) for c in _MONEY_COLS)} AS beyond FROM raw)"""

LOAD_FACT_ENFORCING_KEYS = f"""WITH {_KEPT},
orphaned AS (SELECT *, COALESCE(vendorid, 0) NOT BETWEEN 0 AND 2 OR COALESCE(payment_type, 0) NOT BETWEEN 0 AND 6
                       OR round_even(COALESCE(ratecodeid, 0), 0) NOT BETWEEN 0 AND 6 AS orphan FROM judged WHERE {_PERIOD}),
months AS (SELECT periodo, COUNT(*) AS n, COUNT(*) FILTER (kept) AS k, COUNT(*) FILTER (kept AND orphan) AS o,
                  COUNT(*) FILTER (kept AND beyond) AS b FROM orphaned GROUP BY 1),
every AS (SELECT printf('%04d-%02d', y, m) AS periodo FROM range(2022, 2025) t(y), range(1, 13) u(m))
SELECT periodo, CASE WHEN o + b > 0 THEN 0 ELSE COALESCE(n, 0) END AS filas_raw, CASE WHEN o + b > 0 THEN 0 ELSE COALESCE(k, 0) END AS filas_clean,
       CAST(CASE WHEN o + b > 0 OR n IS NULL THEN 0 ELSE round_even(CAST(k AS DECIMAL(38,0)) * 100 / n, 1) END AS DOUBLE) AS pct_retenido,
       COALESCE(o, 0) AS huerfanos, COALESCE(b, 0) AS fuera_de_rango,
       CASE WHEN n IS NULL THEN 'SIN DATOS' WHEN o + b = 0 THEN 'OK'
            ELSE 'ERROR: ' || concat_ws(' and ', CASE WHEN o > 0 THEN o || ' rows with a code that no dimension knows' END,
                                        CASE WHEN b > 0 THEN b || ' rows with a value beyond decimal(8,2)' END) END AS estado
FROM every LEFT JOIN months USING (periodo)"""

ACCOUNT_FOR_DELIVERED_ROWS = f"""WITH {_KEPT},
failed AS (SELECT DISTINCT periodo FROM judged WHERE kept AND beyond),
told AS (SELECT _anio, _mes, CASE WHEN tpep_pickup_datetime IS NULL THEN 1 WHEN NOT ({_PERIOD}) THEN 2 WHEN NOT kept THEN 3
                                  WHEN periodo IN (SELECT periodo FROM failed) THEN 4 ELSE 5 END AS r FROM judged)
SELECT _anio AS anio, _mes AS mes, COUNT(*) AS filas, COUNT(*) FILTER (r = 1) AS sin_fecha, COUNT(*) FILTER (r = 2) AS fuera_de_periodo,
       COUNT(*) FILTER (r = 3) AS rechazadas, COUNT(*) FILTER (r = 4) AS mes_fallido, COUNT(*) FILTER (r = 5) AS en_fact
FROM told GROUP BY 1, 2"""

_AMOUNTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
            "congestion_surcharge", "airport_fee")
_SHARED = ("vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "ratecodeid",
           "store_and_fwd_flag", "pulocationid", "dolocationid")

CANCEL_REFUNDED_TRIPS = f"""WITH {_RAW},
sided AS (SELECT sign(total_amount) AS side, {', '.join(_SHARED)}, {', '.join(f'{c} * sign(total_amount) + 0.0 AS {c}' for c in _AMOUNTS)}
          FROM raw WHERE total_amount <> 0),
keys AS (SELECT tpep_pickup_datetime AS t, total_amount AS amount, COUNT(*) FILTER (side > 0) AS c, COUNT(*) FILTER (side < 0) AS r
         FROM sided GROUP BY {', '.join((*_SHARED, *_AMOUNTS))})
SELECT CAST(year(t) AS INTEGER) AS anio, CAST(month(t) AS INTEGER) AS mes, CAST(SUM(c) AS BIGINT) AS cobros, CAST(SUM(r) AS BIGINT) AS reembolsos,
       CAST(SUM(least(c, r)) AS BIGINT) AS parejas, SUM(least(c, r) * amount) AS importe_anulado
FROM keys GROUP BY 1, 2"""

FACT_QUARANTINE_REPORT = f"""WITH {_KEPT},
columns AS ({' UNION ALL '.join(f"SELECT periodo, '{c}' AS columna, _anio, _mes FROM judged WHERE kept AND {_beyond(c)}" for c in _MONEY_COLS)})
SELECT periodo, columna, _anio AS anio_archivo, _mes AS mes_archivo, COUNT(*) AS filas FROM columns GROUP BY ALL"""

PEAK_TRIPS_UNDER_WAY = f"""WITH {MODEL},
events AS (SELECT pickup_datetime AS t, 1 AS d FROM fact UNION ALL SELECT dropoff_datetime, -1 FROM fact
           UNION ALL SELECT date_trunc('day', dropoff_datetime), 0 FROM fact
           WHERE pickup_datetime < date_trunc('day', dropoff_datetime) AND date_trunc('day', dropoff_datetime) < dropoff_datetime),
moments AS (SELECT t, SUM(SUM(d)) OVER (ORDER BY t) AS n FROM events GROUP BY t)
SELECT CAST(t AS DATE) AS fecha, CAST(n AS BIGINT) AS viajes_max, t AS momento FROM moments WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY CAST(t AS DATE) ORDER BY n DESC, t) = 1"""

LOAD_LOG_HISTORY = """WITH records AS (SELECT DISTINCT * FROM load_audit),
placed AS (SELECT *, lag(filas) OVER w AS filas_antes, row_number() OVER w AS orden FROM records
           WINDOW w AS (PARTITION BY anio, mes ORDER BY ejecutado_en, id))
SELECT anio, mes, CAST(orden AS INTEGER) AS orden, id, ejecutado_en, filas, estado, filas_antes, COALESCE(filas_antes <> filas, false) AS cambio
FROM placed"""

DELIVERY_SQL = {
    "load_fact_enforcing_keys": LOAD_FACT_ENFORCING_KEYS,
    "account_for_delivered_rows": ACCOUNT_FOR_DELIVERED_ROWS,
    "cancel_refunded_trips": CANCEL_REFUNDED_TRIPS,
    "fact_quarantine_report": FACT_QUARANTINE_REPORT,
    "peak_trips_under_way": PEAK_TRIPS_UNDER_WAY,
    "load_log_history": LOAD_LOG_HISTORY,
}
