"""Reference SQL (DuckDB dialect) stating what the reports over source tables return.

The source tables are visible as views named after their tables.  ``RAW_ROWS``
repeats the raw load (names normalised, the drifted month conformed, strict
timestamp text, NaN as NULL, lineage from the file name); ``MODEL`` repeats the
quality rules, the date dimension and the fact.  Averages are computed from
integer cents and rounded half away from zero, so no floating-point step
decides a result.  Tests compare each report with its statement here.
"""

from __future__ import annotations

_TS = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"
_IN_PERIOD_FILE = "regexp_matches(source_file, '^trips_(2023|2024)-(0[1-9]|1[0-2])\\.parquet$')"


def _nan(c: str) -> str:
    # NaN is recognised through its text form: DuckDB may fold isnan() to false from file statistics.
    return f"CASE WHEN lower(CAST(CAST({c} AS DOUBLE) AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _ts(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_TS}) THEN TRY_CAST({c} AS TIMESTAMP) END"


_DOUBLES = (
    "passenger_count", "trip_distance", "RatecodeID", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
)


def _raw_select(table: str, drift: bool) -> str:
    def col(name: str, out: str) -> str:
        if name in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
            return f"{_ts(name) if drift else name} AS {out}"
        if name in _DOUBLES:
            return f"{_nan(name)} AS {out}"
        return f"CAST({name} AS BIGINT) AS {out}"

    cols = [
        col("VendorID", "vendorid"), col("tpep_pickup_datetime", "tpep_pickup_datetime"),
        col("tpep_dropoff_datetime", "tpep_dropoff_datetime"), col("passenger_count", "passenger_count"),
        col("trip_distance", "trip_distance"), col("RatecodeID", "ratecodeid"),
        "store_and_fwd_flag", col("PULocationID", "pulocationid"), col("DOLocationID", "dolocationid"),
        col("payment_type", "payment_type"),
        *[col(c, c) for c in ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                              "improvement_surcharge", "total_amount", "congestion_surcharge")],
        "CAST(NULL AS DOUBLE) AS airport_fee" if drift else f"{_nan('Airport_fee')} AS airport_fee",
        "CAST(substr(source_file, 7, 4) AS INTEGER) AS _anio",
        "CAST(substr(source_file, 12, 2) AS INTEGER) AS _mes",
    ]
    return f"SELECT {', '.join(cols)} FROM {table} WHERE {_IN_PERIOD_FILE}"


# Raw rows of the period's monthly files, as loaded into the raw layer.
RAW_ROWS = f"raw AS ({_raw_select('taxi_trips', False)} UNION ALL {_raw_select('taxi_trips_drift', True)})"

_MICROS = "date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime)"
_IN_PERIOD = "tpep_pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'"
_RULES = (
    ("dropoff_after_pickup", "tpep_dropoff_datetime > tpep_pickup_datetime"),
    ("duration_1_300", f"{_MICROS} BETWEEN 60000000 AND 18000000000"),
    ("distance_0_1_200", "trip_distance BETWEEN 0.1 AND 200"),
    ("fare_1_1000", "fare_amount BETWEEN 1 AND 1000"),
    ("total_positive", "total_amount > 0"),
    ("passengers_1_8", "passenger_count BETWEEN 1 AND 8"),
    ("locations_present", "pulocationid IS NOT NULL AND dolocationid IS NOT NULL"),
)
_PASSES = " AND ".join(f"COALESCE({r}, false)" for _, r in _RULES)


def _money(c: str) -> str:
    return f"ROUND(CAST({c} AS DECIMAL(18,9)), 2)"


_OPTIONAL = ("extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee")
_MONEY_COLS = ("trip_distance", "fare_amount", *_OPTIONAL, "total_amount")

# Quality rules, date dimension and fact (months with a value beyond decimal(8,2) left out).
MODEL = (
    RAW_ROWS
    + f""",
kept AS (SELECT * FROM raw WHERE {_IN_PERIOD} AND {_PASSES}),
dim_fecha AS (
  SELECT CAST(row_number() OVER (ORDER BY fecha) AS INTEGER) AS fecha_id, fecha,
         CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes,
         CAST(day(fecha) AS INTEGER) AS dia, CAST(dayofweek(fecha) AS INTEGER) AS dia_semana,
         dayofweek(fecha) IN (0, 6) AS es_finde
  FROM (SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS fecha FROM raw WHERE {_IN_PERIOD})),
staged AS (
  SELECT d.fecha_id,
         COALESCE(CAST(round_even(k.vendorid, 0) AS INTEGER), 0) AS vendor_id,
         CAST(k.pulocationid AS INTEGER) AS pickup_location_id,
         CAST(k.dolocationid AS INTEGER) AS dropoff_location_id,
         COALESCE(CAST(round_even(k.payment_type, 0) AS INTEGER), 0) AS payment_id,
         COALESCE(CAST(round_even(k.ratecodeid, 0) AS INTEGER), 0) AS ratecode_id,
         CAST(round_even(k.passenger_count, 0) AS INTEGER) AS passenger_count,
         {_money('k.trip_distance')} AS trip_distance,
         {_money('k.fare_amount')} AS fare_amount,
         {', '.join(f"COALESCE({_money('k.' + c)}, 0) AS {c}" for c in _OPTIONAL)},
         {_money('k.total_amount')} AS total_amount,
         CAST(((date_diff('microsecond', k.tpep_pickup_datetime, k.tpep_dropoff_datetime) + 300000) // 600000) AS DECIMAL(18,0)) / 100 AS duracion_minutos,
         k.tpep_pickup_datetime AS pickup_datetime, k.tpep_dropoff_datetime AS dropoff_datetime,
         strftime(k.tpep_pickup_datetime, '%Y-%m') AS periodo,
         ({' AND '.join(f"(k.{c} IS NULL OR abs({_money('k.' + c)}) < 1000000)" for c in _MONEY_COLS)}) AS fits
  FROM kept k JOIN dim_fecha d ON CAST(k.tpep_pickup_datetime AS DATE) = d.fecha),
fact AS (
  SELECT fecha_id, vendor_id, pickup_location_id, dropoff_location_id, payment_id, ratecode_id, passenger_count,
         {', '.join(f"CAST({c} AS DECIMAL(8,2)) AS {c}" for c in (*_MONEY_COLS, 'duracion_minutos'))},
         pickup_datetime, dropoff_datetime, periodo
  FROM staged WHERE periodo NOT IN (SELECT periodo FROM staged WHERE NOT fits)),
dim_vendor AS (SELECT * FROM (VALUES (0, 'Desconocido'), (1, 'Creative Mobile Technologies'), (2, 'VeriFone Inc')) v(vendor_id, vendor_nombre)),
dim_payment_type AS (SELECT * FROM (VALUES (0, 'No especificado'), (1, 'Tarjeta de crédito'), (2, 'Efectivo'), (3, 'Sin cargo'), (4, 'Disputa'), (5, 'Desconocido'), (6, 'Viaje cancelado')) v(payment_id, payment_nombre)),
dim_ratecode AS (SELECT * FROM (VALUES (0, 'No especificado'), (1, 'Tarifa estándar NYC'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau o Westchester'), (5, 'Tarifa negociada'), (6, 'Viaje grupal')) v(ratecode_id, ratecode_descripcion))"""
)


def mean_sql(col: str, places: int, type_: str = "DECIMAL(10,2)") -> str:
    """Exact mean of a decimal(8,2) column, rounded once half away from zero, from integer cents."""
    scale = 10 ** (2 - places) if places <= 2 else 1
    s = f"SUM(CAST({col} * 100 AS HUGEINT))"
    n = f"(COUNT({col}) * {scale})"
    units = f"CASE WHEN {s} >= 0 THEN ({s} * 2 + {n}) // ({n} * 2) ELSE -((-{s} * 2 + {n}) // ({n} * 2)) END"
    return f"CAST(CAST({units} AS DECIMAL(38,0)) / {10 ** places} AS {type_})"


RAW_MONTHLY_COUNTS = f"""WITH {RAW_ROWS}
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS anio, CAST(month(tpep_pickup_datetime) AS INTEGER) AS mes,
       CAST(COUNT(*) AS BIGINT) AS viajes
FROM raw GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST"""

KEY_NULL_COUNTS = f"""WITH {RAW_ROWS}
SELECT CAST(COUNT(*) AS BIGINT) AS total,
       CAST(SUM(CASE WHEN tpep_pickup_datetime IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS nulos_pickup,
       CAST(SUM(CASE WHEN tpep_dropoff_datetime IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS nulos_dropoff,
       CAST(SUM(CASE WHEN trip_distance IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS nulos_dist,
       CAST(SUM(CASE WHEN total_amount IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS nulos_total
FROM raw"""

RAW_EXTENT = f"""WITH {RAW_ROWS}
SELECT CAST(COUNT(*) AS BIGINT) AS total_filas, MIN(tpep_pickup_datetime) AS fecha_min, MAX(tpep_pickup_datetime) AS fecha_max
FROM raw"""

LATE_FILED_TRIPS = f"""WITH {RAW_ROWS}
SELECT _anio AS anio_archivo, _mes AS mes_archivo,
       CAST(year(tpep_pickup_datetime) AS INTEGER) AS anio_viaje, CAST(month(tpep_pickup_datetime) AS INTEGER) AS mes_viaje,
       CAST(COUNT(*) AS BIGINT) AS filas
FROM raw WHERE tpep_pickup_datetime IS NOT NULL
  AND (year(tpep_pickup_datetime) <> _anio OR month(tpep_pickup_datetime) <> _mes)
GROUP BY 1, 2, 3, 4"""

_SOURCE_COLS = (
    "vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, "
    "store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee"
)

DUPLICATE_ROW_REPORT = f"""WITH {RAW_ROWS}
SELECT _anio AS anio, _mes AS mes, CAST(SUM(n) AS BIGINT) AS filas, CAST(COUNT(*) AS BIGINT) AS filas_distintas,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS repetidas
FROM (SELECT _anio, _mes, {_SOURCE_COLS}, COUNT(*) AS n FROM raw GROUP BY ALL) GROUP BY 1, 2"""

DROP_DUPLICATE_TRIPS = f"""WITH {RAW_ROWS}
SELECT {_SOURCE_COLS}, arg_min(_anio, _anio * 100 + _mes) AS _anio, arg_min(_mes, _anio * 100 + _mes) AS _mes
FROM raw GROUP BY ALL"""

BUILD_DIM_LOCATION = f"""WITH {RAW_ROWS}
SELECT CAST(id AS INTEGER) AS location_id, CAST(NULL AS VARCHAR) AS borough, CAST(NULL AS VARCHAR) AS zone
FROM (SELECT pulocationid AS id FROM raw UNION SELECT dolocationid FROM raw) WHERE id IS NOT NULL"""

BUILD_DIM_FECHA = f"WITH {MODEL} SELECT * FROM dim_fecha"

APPLY_QUALITY_RULES = f"WITH {MODEL} SELECT * FROM kept"

RETENTION_BY_VENDOR = f"""WITH {RAW_ROWS}
SELECT periodo, vendorid, filas_raw, filas_clean,
       CAST(CASE WHEN filas_raw = 0 THEN 0 ELSE round_even(CAST(filas_clean AS DECIMAL(38,0)) * 100 / filas_raw, 1) END AS DOUBLE) AS pct_retenido
FROM (SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS periodo, vendorid, CAST(COUNT(*) AS BIGINT) AS filas_raw,
             CAST(COUNT(*) FILTER (WHERE {_PASSES}) AS BIGINT) AS filas_clean
      FROM raw WHERE {_IN_PERIOD} GROUP BY 1, 2)"""

REJECTION_REASON_COUNTS = f"""WITH {RAW_ROWS},
months AS (SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS periodo, * FROM raw WHERE {_IN_PERIOD})
{' UNION ALL '.join(f"SELECT periodo, '{n}' AS regla, CAST(COUNT(*) FILTER (WHERE NOT COALESCE({r}, false)) AS BIGINT) AS filas FROM months GROUP BY 1" for n, r in _RULES)}
UNION ALL SELECT periodo, 'any' AS regla, CAST(COUNT(*) FILTER (WHERE NOT ({_PASSES})) AS BIGINT) AS filas FROM months GROUP BY 1"""

ZONE_COVERAGE_CHECK = f"""WITH {RAW_ROWS},
uses AS (SELECT pulocationid AS id, 1 AS p, 0 AS d FROM raw WHERE pulocationid IS NOT NULL
         UNION ALL SELECT dolocationid, 0, 1 FROM raw WHERE dolocationid IS NOT NULL),
usage AS (SELECT id, SUM(p) AS p, SUM(d) AS d FROM uses GROUP BY id),
known AS (SELECT DISTINCT CAST(LocationID AS BIGINT) AS id FROM taxi_zones)
SELECT CAST(COALESCE(u.id, k.id) AS BIGINT) AS location_id, CAST(COALESCE(u.p, 0) AS BIGINT) AS pickups,
       CAST(COALESCE(u.d, 0) AS BIGINT) AS dropoffs, k.id IS NOT NULL AS en_lookup
FROM usage u FULL OUTER JOIN known k ON u.id = k.id"""

FACT_KPIS = f"""WITH {MODEL}
SELECT MIN(pickup_datetime) AS fecha_min, MAX(pickup_datetime) AS fecha_max, CAST(COUNT(*) AS BIGINT) AS total_viajes,
       {mean_sql('total_amount', 2, 'DECIMAL(18,2)')} AS tarifa_promedio,
       {mean_sql('duracion_minutos', 1, 'DECIMAL(18,1)')} AS duracion_prom_min,
       {mean_sql('trip_distance', 2, 'DECIMAL(18,2)')} AS distancia_prom,
       CAST(ROUND(SUM(total_amount), 0) AS DECIMAL(20,0)) AS ingreso_total
FROM fact"""

CLEAN_MONTHLY_COUNTS = f"""WITH {MODEL}
SELECT d.anio, d.mes, CAST(COUNT(*) AS BIGINT) AS viajes_clean FROM fact f JOIN dim_fecha d USING (fecha_id)
GROUP BY 1, 2 ORDER BY 1, 2"""

VENDOR_MONTHLY_TRIPS = f"""WITH {MODEL}
SELECT d.anio, d.mes, v.vendor_nombre, CAST(COUNT(*) AS BIGINT) AS viajes, {mean_sql('f.total_amount', 2)} AS tarifa_prom
FROM fact f JOIN dim_fecha d USING (fecha_id) JOIN dim_vendor v USING (vendor_id) GROUP BY 1, 2, 3"""

VENDOR_MONTHLY_SUMMARY = f"""SELECT * FROM ({VENDOR_MONTHLY_TRIPS}) ORDER BY anio, mes, vendor_nombre LIMIT 12"""

WEEKDAY_WEEKEND_SUMMARY = f"""WITH {MODEL}
SELECT d.anio, d.mes, d.es_finde, CAST(COUNT(*) AS BIGINT) AS viajes, {mean_sql('f.total_amount', 2)} AS tarifa_prom,
       {mean_sql('f.duracion_minutos', 2)} AS duracion_prom
FROM fact f JOIN dim_fecha d USING (fecha_id) GROUP BY 1, 2, 3"""

ZONE_PAIR_TRIP_COUNTS = f"""WITH {MODEL}
SELECT pickup_location_id, dropoff_location_id, CAST(COUNT(*) AS BIGINT) AS viajes,
       CAST(SUM(total_amount) AS DECIMAL(18,2)) AS ingreso, {mean_sql('duracion_minutos', 2)} AS duracion_prom
FROM fact GROUP BY 1, 2"""

TOP_PICKUP_ZONES_MONTHLY = f"""WITH {MODEL},
c AS (SELECT d.anio, d.mes, f.pickup_location_id, CAST(COUNT(*) AS BIGINT) AS viajes
      FROM fact f JOIN dim_fecha d USING (fecha_id) GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY anio, mes ORDER BY viajes DESC, pickup_location_id) AS INTEGER) AS rango FROM c)
SELECT anio, mes, rango, pickup_location_id, viajes FROM r WHERE rango <= 10"""

HOURLY_PICKUP_PROFILE = f"""WITH {MODEL}
SELECT CAST(hour(f.pickup_datetime) AS INTEGER) AS hora, d.es_finde, CAST(COUNT(*) AS BIGINT) AS viajes,
       {mean_sql('f.total_amount', 2)} AS tarifa_prom, {mean_sql('f.duracion_minutos', 2)} AS duracion_prom
FROM fact f JOIN dim_fecha d USING (fecha_id) GROUP BY 1, 2"""

AIRPORT_TRIP_SUMMARY = f"""WITH {MODEL}
SELECT d.anio, d.mes, CAST(COUNT(*) AS BIGINT) AS viajes, CAST(SUM(f.total_amount) AS DECIMAL(18,2)) AS ingreso,
       {mean_sql('f.fare_amount', 2)} AS tarifa_prom
FROM fact f JOIN dim_fecha d USING (fecha_id) WHERE f.airport_fee > 0 GROUP BY 1, 2"""

TIP_SUMMARY_BY_PAYMENT = f"""WITH {MODEL}
SELECT d.anio, d.mes, f.payment_id, CAST(COUNT(*) AS BIGINT) AS viajes,
       CAST(COUNT(*) FILTER (WHERE f.tip_amount > 0) AS BIGINT) AS con_propina,
       CAST(SUM(f.tip_amount) AS DECIMAL(18,2)) AS propina_total, {mean_sql('f.tip_amount', 2)} AS propina_prom
FROM fact f JOIN dim_fecha d USING (fecha_id) GROUP BY 1, 2, 3"""

MONTHLY_REVENUE_COMPONENTS = f"""WITH {MODEL}
SELECT d.anio, d.mes, CAST(COUNT(*) AS BIGINT) AS viajes,
       {', '.join(f"CAST(SUM(f.{c}) AS DECIMAL(18,2)) AS suma_{c}" for c in ('fare_amount', *_OPTIONAL[:5], 'congestion_surcharge', 'airport_fee', 'total_amount'))}
FROM fact f JOIN dim_fecha d USING (fecha_id) GROUP BY 1, 2"""

DAILY_TRIP_SUMMARY = f"""WITH {MODEL}
SELECT d.fecha, d.dia_semana, d.es_finde, CAST(COUNT(*) AS BIGINT) AS viajes, CAST(SUM(f.total_amount) AS DECIMAL(18,2)) AS ingreso,
       {mean_sql('f.duracion_minutos', 2)} AS duracion_prom, {mean_sql('f.trip_distance', 2)} AS distancia_prom
FROM fact f JOIN dim_fecha d USING (fecha_id) GROUP BY 1, 2, 3"""

PAYMENT_MONTHLY_MIX = f"""WITH {MODEL},
g AS (SELECT d.anio, d.mes, f.payment_id, CAST(COUNT(*) AS BIGINT) AS viajes, CAST(SUM(f.total_amount) AS DECIMAL(18,2)) AS ingreso
      FROM fact f JOIN dim_fecha d USING (fecha_id) GROUP BY 1, 2, 3),
t AS (SELECT *, SUM(viajes) OVER (PARTITION BY anio, mes) AS total FROM g)
SELECT t.anio, t.mes, t.payment_id, p.payment_nombre, t.viajes, t.ingreso,
       CAST(CAST((t.viajes * 20000 + t.total) // (t.total * 2) AS DECIMAL(38,0)) / 100 AS DECIMAL(5,2)) AS pct_viajes
FROM t LEFT JOIN dim_payment_type p USING (payment_id)"""

RATECODE_MONTHLY_SUMMARY = f"""WITH {MODEL}
SELECT d.anio, d.mes, f.ratecode_id, r.ratecode_descripcion, CAST(COUNT(*) AS BIGINT) AS viajes,
       {mean_sql('f.fare_amount', 2)} AS tarifa_prom, {mean_sql('f.trip_distance', 2)} AS distancia_prom
FROM fact f JOIN dim_fecha d USING (fecha_id) LEFT JOIN dim_ratecode r USING (ratecode_id) GROUP BY 1, 2, 3, 4"""

ORPHAN_KEY_CHECK = f"""WITH {MODEL},
c AS (
  SELECT 'Viajes sin fecha' AS "check", COUNT(*) FILTER (WHERE fecha_id NOT IN (SELECT fecha_id FROM dim_fecha) OR fecha_id IS NULL) AS n FROM fact
  UNION ALL SELECT 'Viajes sin vendor', COUNT(*) FILTER (WHERE vendor_id NOT IN (SELECT vendor_id FROM dim_vendor) OR vendor_id IS NULL) FROM fact
  UNION ALL SELECT 'Viajes sin payment', COUNT(*) FILTER (WHERE payment_id NOT IN (SELECT payment_id FROM dim_payment_type) OR payment_id IS NULL) FROM fact)
SELECT "check", CAST(n AS BIGINT) AS huerfanos,
       CASE WHEN n = 0 THEN 'OK' ELSE 'ALERTA — ' || format('{{:,}}', n) || ' huérfanos' END AS estado
FROM c"""

# Report name -> reference SQL.
REFERENCE_SQL = {
    "raw_monthly_counts": RAW_MONTHLY_COUNTS,
    "key_null_counts": KEY_NULL_COUNTS,
    "raw_extent": RAW_EXTENT,
    "late_filed_trips": LATE_FILED_TRIPS,
    "duplicate_row_report": DUPLICATE_ROW_REPORT,
    "drop_duplicate_trips": DROP_DUPLICATE_TRIPS,
    "build_dim_location": BUILD_DIM_LOCATION,
    "build_dim_fecha": BUILD_DIM_FECHA,
    "apply_quality_rules": APPLY_QUALITY_RULES,
    "retention_by_vendor": RETENTION_BY_VENDOR,
    "rejection_reason_counts": REJECTION_REASON_COUNTS,
    "zone_coverage_check": ZONE_COVERAGE_CHECK,
    "fact_kpis": FACT_KPIS,
    "clean_monthly_counts": CLEAN_MONTHLY_COUNTS,
    "vendor_monthly_trips": VENDOR_MONTHLY_TRIPS,
    "vendor_monthly_summary": VENDOR_MONTHLY_SUMMARY,
    "weekday_weekend_summary": WEEKDAY_WEEKEND_SUMMARY,
    "zone_pair_trip_counts": ZONE_PAIR_TRIP_COUNTS,
    "top_pickup_zones_monthly": TOP_PICKUP_ZONES_MONTHLY,
    "hourly_pickup_profile": HOURLY_PICKUP_PROFILE,
    "airport_trip_summary": AIRPORT_TRIP_SUMMARY,
    "tip_summary_by_payment": TIP_SUMMARY_BY_PAYMENT,
    "monthly_revenue_components": MONTHLY_REVENUE_COMPONENTS,
    "daily_trip_summary": DAILY_TRIP_SUMMARY,
    "payment_monthly_mix": PAYMENT_MONTHLY_MIX,
    "ratecode_monthly_summary": RATECODE_MONTHLY_SUMMARY,
    "orphan_key_check": ORPHAN_KEY_CHECK,
}


_PROFILE_TYPES = (
    ("vendorid", "bigint"), ("tpep_pickup_datetime", "timestamp_ntz"), ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "double"), ("trip_distance", "double"), ("ratecodeid", "double"), ("store_and_fwd_flag", "string"),
    ("pulocationid", "bigint"), ("dolocationid", "bigint"), ("payment_type", "bigint"), ("fare_amount", "double"),
    ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"), ("tolls_amount", "double"),
    ("improvement_surcharge", "double"), ("total_amount", "double"), ("congestion_surcharge", "double"),
    ("airport_fee", "double"), ("_anio", "int"), ("_mes", "int"),
)

PROFILE_RAW_COLUMNS = f"""WITH {RAW_ROWS}
{' UNION ALL '.join(f"SELECT '{c}' AS column, '{t}' AS type, CAST(COUNT({c}) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS nulls FROM raw" for c, t in _PROFILE_TYPES)}"""

# The six fact keys with the dimension each must match (location members from raw).
ORPHAN_MEMBERS = f"""dim_location AS (
  SELECT DISTINCT CAST(id AS INTEGER) AS location_id FROM (SELECT pulocationid AS id FROM raw UNION ALL SELECT dolocationid FROM raw) WHERE id IS NOT NULL)"""

MONTHLY_ORPHAN_TREND = f"""WITH {MODEL}, {ORPHAN_MEMBERS}
SELECT periodo, clave, CAST(huerfanos AS BIGINT) AS huerfanos FROM (
  SELECT periodo,
    COUNT(*) FILTER (WHERE fecha_id IS NULL OR fecha_id NOT IN (SELECT fecha_id FROM dim_fecha)) AS fecha,
    COUNT(*) FILTER (WHERE vendor_id IS NULL OR vendor_id NOT IN (SELECT vendor_id FROM dim_vendor)) AS vendor,
    COUNT(*) FILTER (WHERE pickup_location_id IS NULL OR pickup_location_id NOT IN (SELECT location_id FROM dim_location)) AS pickup_location,
    COUNT(*) FILTER (WHERE dropoff_location_id IS NULL OR dropoff_location_id NOT IN (SELECT location_id FROM dim_location)) AS dropoff_location,
    COUNT(*) FILTER (WHERE payment_id IS NULL OR payment_id NOT IN (SELECT payment_id FROM dim_payment_type)) AS payment,
    COUNT(*) FILTER (WHERE ratecode_id IS NULL OR ratecode_id NOT IN (SELECT ratecode_id FROM dim_ratecode)) AS ratecode
  FROM fact GROUP BY periodo)
UNPIVOT (huerfanos FOR clave IN (fecha, vendor, pickup_location, dropoff_location, payment, ratecode))"""

CHECK_MODEL_CONSTRAINTS = f"""WITH {MODEL}, {ORPHAN_MEMBERS}
SELECT restriccion, CAST(violaciones AS BIGINT) AS violaciones FROM (
  SELECT 'pk_fact_viajes' AS restriccion, 0 AS violaciones
  UNION ALL SELECT 'pk_dim_fecha', COUNT(*) - COUNT(DISTINCT fecha_id) + COUNT(*) FILTER (WHERE fecha_id IS NULL) FROM dim_fecha
  UNION ALL SELECT 'pk_dim_location', COUNT(*) - COUNT(DISTINCT location_id) + COUNT(*) FILTER (WHERE location_id IS NULL) FROM dim_location
  UNION ALL SELECT 'uq_dim_fecha_fecha', COUNT(fecha) - COUNT(DISTINCT fecha) FROM dim_fecha
  UNION ALL SELECT 'nn_dim_fecha_fecha', COUNT(*) FILTER (WHERE fecha IS NULL) FROM dim_fecha
  UNION ALL SELECT 'fk_fecha', COUNT(*) FILTER (WHERE fecha_id IS NOT NULL AND fecha_id NOT IN (SELECT fecha_id FROM dim_fecha)) FROM staged
  UNION ALL SELECT 'fk_vendor', COUNT(*) FILTER (WHERE vendor_id NOT IN (SELECT vendor_id FROM dim_vendor)) FROM staged
  UNION ALL SELECT 'fk_pickup_location', COUNT(*) FILTER (WHERE pickup_location_id NOT IN (SELECT location_id FROM dim_location)) FROM staged
  UNION ALL SELECT 'fk_dropoff_location', COUNT(*) FILTER (WHERE dropoff_location_id NOT IN (SELECT location_id FROM dim_location)) FROM staged
  UNION ALL SELECT 'fk_payment', COUNT(*) FILTER (WHERE payment_id NOT IN (SELECT payment_id FROM dim_payment_type)) FROM staged
  UNION ALL SELECT 'fk_ratecode', COUNT(*) FILTER (WHERE ratecode_id NOT IN (SELECT ratecode_id FROM dim_ratecode)) FROM staged
  UNION ALL SELECT 'range_decimal_8_2', COUNT(*) FILTER (WHERE NOT fits) FROM staged)"""

_ZONES_NAMED = "SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone FROM taxi_zones"

ENRICH_LOCATION_DIMENSION = f"""WITH {RAW_ROWS}, {ORPHAN_MEMBERS}
SELECT d.location_id, z.borough, z.zone FROM dim_location d LEFT JOIN ({_ZONES_NAMED}) z USING (location_id)"""

INSERT_MISSING_ZONES = f"""WITH {RAW_ROWS}, {ORPHAN_MEMBERS}
SELECT CAST(LocationID AS BIGINT) AS location_id, Borough AS borough, Zone AS zone FROM taxi_zones
UNION ALL
SELECT CAST(location_id AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM dim_location
WHERE location_id NOT IN (SELECT LocationID FROM taxi_zones)"""

RESOLVE_TRIP_ZONES = f"""WITH {MODEL}, {ORPHAN_MEMBERS},
named AS (SELECT d.location_id, z.borough, z.zone FROM dim_location d LEFT JOIN ({_ZONES_NAMED}) z USING (location_id))
SELECT f.pickup_datetime, f.dropoff_datetime, f.total_amount,
       f.pickup_location_id, p.borough AS pickup_borough, p.zone AS pickup_zone,
       f.dropoff_location_id, d.borough AS dropoff_borough, d.zone AS dropoff_zone
FROM fact f LEFT JOIN named p ON f.pickup_location_id = p.location_id LEFT JOIN named d ON f.dropoff_location_id = d.location_id"""

BOROUGH_MONTHLY_REVENUE = f"""WITH {MODEL}, {ORPHAN_MEMBERS},
named AS (SELECT d.location_id, z.borough FROM dim_location d LEFT JOIN ({_ZONES_NAMED}) z USING (location_id))
SELECT dd.anio, dd.mes, n.borough, CAST(COUNT(*) AS BIGINT) AS viajes, CAST(SUM(f.total_amount) AS DECIMAL(18,2)) AS ingreso
FROM fact f JOIN dim_fecha dd USING (fecha_id) LEFT JOIN named n ON f.pickup_location_id = n.location_id
GROUP BY 1, 2, 3"""

REFERENCE_SQL.update({
    "profile_raw_columns": PROFILE_RAW_COLUMNS,
    "monthly_orphan_trend": MONTHLY_ORPHAN_TREND,
    "check_model_constraints": CHECK_MODEL_CONSTRAINTS,
    "enrich_location_dimension": ENRICH_LOCATION_DIMENSION,
    "insert_missing_zones": INSERT_MISSING_ZONES,
    "resolve_trip_zones": RESOLVE_TRIP_ZONES,
    "borough_monthly_revenue": BOROUGH_MONTHLY_REVENUE,
})

SERVICE_ZONE_MONTHLY_REVENUE = f"""WITH {MODEL}
SELECT d.anio, d.mes, z.service_zone, CAST(COUNT(*) AS BIGINT) AS viajes, CAST(SUM(f.total_amount) AS DECIMAL(18,2)) AS ingreso
FROM fact f JOIN dim_fecha d USING (fecha_id)
LEFT JOIN (SELECT CAST(LocationID AS INTEGER) AS pickup_location_id, service_zone FROM taxi_zones) z USING (pickup_location_id)
GROUP BY 1, 2, 3"""

REFERENCE_SQL.update({
    "profile_raw_columns": PROFILE_RAW_COLUMNS,
    "monthly_orphan_trend": MONTHLY_ORPHAN_TREND,
    "check_model_constraints": CHECK_MODEL_CONSTRAINTS,
    "enrich_location_dimension": ENRICH_LOCATION_DIMENSION,
    "insert_missing_zones": INSERT_MISSING_ZONES,
    "resolve_trip_zones": RESOLVE_TRIP_ZONES,
    "borough_monthly_revenue": BOROUGH_MONTHLY_REVENUE,
})

SERVICE_ZONE_MONTHLY_REVENUE = f"""WITH {MODEL}
SELECT d.anio, d.mes, z.service_zone, CAST(COUNT(*) AS BIGINT) AS viajes, CAST(SUM(f.total_amount) AS DECIMAL(18,2)) AS ingreso
FROM fact f JOIN dim_fecha d USING (fecha_id)
LEFT JOIN (SELECT CAST(LocationID AS INTEGER) AS pickup_location_id, service_zone FROM taxi_zones) z USING (pickup_location_id)
GROUP BY 1, 2, 3"""

LOAD_LOG_HISTORY = """WITH runs AS (SELECT DISTINCT * FROM load_log)
SELECT anio, mes, id, ejecutado_en, filas, estado,
       CAST(row_number() OVER w AS INTEGER) AS carga,
       COALESCE(lag(filas) OVER w <> filas, false) AS cambio_filas
FROM runs WINDOW w AS (PARTITION BY anio, mes ORDER BY ejecutado_en, id)"""

REFERENCE_SQL.update({
    "service_zone_monthly_revenue": SERVICE_ZONE_MONTHLY_REVENUE,
})
