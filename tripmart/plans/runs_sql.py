"""Reference SQL (DuckDB dialect) stating the tables and reports the jobs over source tables produce.

Views are named after the source tables; see ``reports_sql`` for the shared
raw-rows and model statements.
"""

from __future__ import annotations

from tripmart.plans.reports_sql import MODEL, RAW_MONTHLY_COUNTS, RAW_ROWS, _raw_select

_MONTHS = """months AS (
  SELECT CAST(y AS INTEGER) AS anio, CAST(m AS INTEGER) AS mes, printf('%04d-%02d', y, m) AS periodo
  FROM range(2023, 2025) t(y), range(1, 13) u(m))"""

# The raw table after a load of the period.
INGEST_RAW_MONTHS = f"WITH {RAW_ROWS} SELECT * FROM raw"

VALIDATE_RAW_LOAD = f"""WITH {RAW_ROWS}, {_MONTHS},
counts AS (SELECT _anio AS anio, _mes AS mes, COUNT(*) AS n FROM raw GROUP BY 1, 2)
SELECT m.anio, m.mes, CAST(COALESCE(c.n, 0) AS BIGINT) AS filas,
       CASE WHEN c.n IS NULL THEN 'ERROR: no file delivered: trips_' || m.periodo || '.parquet' ELSE 'OK' END AS estado,
       true AS validado
FROM months m LEFT JOIN counts c USING (anio, mes)"""

BUILD_CLEAN_MODEL = f"""WITH {MODEL}, {_MONTHS},
raw_m AS (SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS periodo, COUNT(*) AS n FROM raw
          WHERE tpep_pickup_datetime >= TIMESTAMP '2023-01-01' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01' GROUP BY 1),
fact_m AS (SELECT periodo, COUNT(*) AS n FROM fact GROUP BY 1),
bad AS (SELECT DISTINCT periodo FROM staged WHERE NOT fits)
SELECT m.periodo,
       CAST(CASE WHEN b.periodo IS NOT NULL THEN 0 ELSE COALESCE(r.n, 0) END AS BIGINT) AS filas_raw,
       CAST(CASE WHEN b.periodo IS NOT NULL THEN 0 ELSE COALESCE(f.n, 0) END AS BIGINT) AS filas_clean,
       CAST(CASE WHEN b.periodo IS NOT NULL OR r.n IS NULL THEN 0
                 ELSE round_even(CAST(COALESCE(f.n, 0) AS DECIMAL(38,0)) * 100 / r.n, 1) END AS DOUBLE) AS pct_retenido,
       CASE WHEN b.periodo IS NOT NULL THEN 'ERROR: numeric field overflow: a value of ' || m.periodo || ' does not fit decimal(8,2)'
            WHEN r.n IS NULL THEN 'SIN DATOS' ELSE 'OK' END AS estado
FROM months m LEFT JOIN raw_m r USING (periodo) LEFT JOIN fact_m f USING (periodo) LEFT JOIN bad b USING (periodo)"""

VALIDATE_CLEAN_MODEL = f"""WITH {MODEL}
SELECT 'fact_viajes' AS tabla, CAST(COUNT(*) AS BIGINT) AS filas FROM fact
UNION ALL SELECT 'dim_vendor', 3 UNION ALL SELECT 'dim_payment_type', 7 UNION ALL SELECT 'dim_ratecode', 7
UNION ALL SELECT 'dim_location', CAST(COUNT(DISTINCT id) AS BIGINT) FROM (SELECT pulocationid AS id FROM raw UNION ALL SELECT dolocationid FROM raw)
UNION ALL SELECT 'dim_fecha', CAST(COUNT(*) AS BIGINT) FROM dim_fecha"""

RELOAD_REISSUED_MONTH = f"""WITH {RAW_ROWS},
reissue AS ({_raw_select('taxi_trips_reissue', False)})
SELECT * FROM raw WHERE NOT (_anio = 2024 AND _mes = 6)
UNION ALL SELECT * FROM reissue WHERE _anio = 2024 AND _mes = 6"""

STREAM_DAILY_ZONE_REVENUE = f"""WITH {MODEL}
SELECT CAST(pickup_datetime AS DATE) AS fecha, pickup_location_id, CAST(COUNT(*) AS BIGINT) AS viajes,
       CAST(SUM(total_amount) AS DECIMAL(18,2)) AS ingreso
FROM fact GROUP BY 1, 2"""

# Job name -> reference SQL.
JOB_SQL = {
    "stream_monthly_trip_counts": RAW_MONTHLY_COUNTS,
    "stream_daily_zone_revenue": STREAM_DAILY_ZONE_REVENUE,
}
