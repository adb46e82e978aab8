"""The trip model: column names, seed members, and the modelled period."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Raw column names after name normalisation (trimmed, lower-cased, blanks as '_').
VENDOR = "vendorid"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PASSENGERS = "passenger_count"
DISTANCE = "trip_distance"
RATECODE = "ratecodeid"
PU_LOCATION = "pulocationid"
DO_LOCATION = "dolocationid"
PAYMENT = "payment_type"
FARE = "fare_amount"
TOTAL = "total_amount"

# Optional charges: a missing value is stored as 0.00 in the fact.
OPTIONAL_CHARGES = (
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Lineage columns: year and month of the file a raw row came in.
FILE_YEAR = "_anio"
FILE_MONTH = "_mes"
LINEAGE = (FILE_YEAR, FILE_MONTH)

# Column of the source tables that names the monthly file a row was delivered in.
SOURCE_FILE = "source_file"

# File name of a month's delivery.
FILE_TEMPLATE = "trips_{year:04d}-{month:02d}.parquet"

# Seed members of the code dimensions (code, label); code 0 stands for a missing value.
VENDOR_SEED = [
    (0, "Desconocido"),
    (1, "Creative Mobile Technologies"),
    (2, "VeriFone Inc"),
]
PAYMENT_SEED = [
    (0, "No especificado"),
    (1, "Tarjeta de crédito"),
    (2, "Efectivo"),
    (3, "Sin cargo"),
    (4, "Disputa"),
    (5, "Desconocido"),
    (6, "Viaje cancelado"),
]
RATECODE_SEED = [
    (0, "No especificado"),
    (1, "Tarifa estándar NYC"),
    (2, "JFK"),
    (3, "Newark"),
    (4, "Nassau o Westchester"),
    (5, "Tarifa negociada"),
    (6, "Viaje grupal"),
]

# Fact columns in table order.
FACT_CODES = ("vendor_id", "pickup_location_id", "dropoff_location_id", "payment_id", "ratecode_id")
FACT_MEASURES = (
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "total_amount",
    "duracion_minutos",
)
FACT_COLUMNS = (
    ("viaje_id", "fecha_id") + FACT_CODES + ("passenger_count",) + FACT_MEASURES
    + ("pickup_datetime", "dropoff_datetime")
)
# Hidden partition column of the fact: pickup month as 'YYYY-MM'.
FACT_PERIOD = "periodo"

CLEAN_TABLES = ("fact_viajes", "dim_vendor", "dim_payment_type", "dim_ratecode", "dim_location", "dim_fecha")


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar months, e.g. Period((2023, 1), (2024, 12))."""

    first: tuple[int, int] = (2023, 1)
    last: tuple[int, int] = (2024, 12)

    @classmethod
    def parse(cls, first: str, last: str | None = None) -> "Period":
        a = tuple(int(x) for x in first.split("-"))
        b = tuple(int(x) for x in (last or first).split("-"))
        return cls((a[0], a[1]), (b[0], b[1]))

    def months(self) -> list[tuple[int, int]]:
        y, m = self.first
        out = []
        while (y, m) <= self.last:
            out.append((y, m))
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        return out

    def labels(self) -> list[str]:
        return [f"{y:04d}-{m:02d}" for y, m in self.months()]

    @property
    def start(self) -> dt.datetime:
        return dt.datetime(self.first[0], self.first[1], 1)

    @property
    def end(self) -> dt.datetime:
        """First instant after the period (exclusive bound)."""
        y, m = self.last
        return dt.datetime(y + 1, 1, 1) if m == 12 else dt.datetime(y, m + 1, 1)

    @property
    def last_day(self) -> dt.datetime:
        """Midnight at the start of the period's last day."""
        return self.end - dt.timedelta(days=1)

    def file_names(self, template: str = FILE_TEMPLATE) -> dict[str, tuple[int, int]]:
        return {template.format(year=y, month=m): (y, m) for y, m in self.months()}


DEFAULT_PERIOD = Period()
