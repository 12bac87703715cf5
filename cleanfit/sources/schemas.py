"""Declared schemas of the input and stored tables."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
}


def _schema(spec: str) -> T.StructType:
    """Schema from ``name TYPE, ...`` (usable before a session exists)."""
    fields = []
    for item in spec.split(","):
        name, typ = item.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


FLATS = _schema(
    "id BIGINT, building_id BIGINT, floor INT, is_apartment BOOLEAN, kitchen_area DOUBLE, "
    "living_area DOUBLE, rooms INT, studio BOOLEAN, total_area DOUBLE, price BIGINT"
)

BUILDINGS = _schema(
    "id BIGINT, build_year INT, building_type_int INT, latitude DOUBLE, longitude DOUBLE, "
    "ceiling_height DOUBLE, flats_count INT, floors_total INT, has_elevator BOOLEAN"
)

FLAT_CHANGES = _schema(
    "change_id BIGINT, flat_id BIGINT, op STRING, changed_at TIMESTAMP, ingested_at TIMESTAMP, "
    "building_id BIGINT, floor INT, is_apartment BOOLEAN, kitchen_area DOUBLE, "
    "living_area DOUBLE, rooms INT, studio BOOLEAN, total_area DOUBLE, price BIGINT"
)

USERS_CHURN = _schema(
    "id BIGINT, customer_id STRING, begin_date DATE, end_date DATE, type STRING, "
    "paperless_billing STRING, payment_method STRING, monthly_charges DOUBLE, "
    "total_charges DOUBLE, internet_service STRING, online_security STRING, "
    "online_backup STRING, device_protection STRING, tech_support STRING, "
    "streaming_tv STRING, streaming_movies STRING, gender STRING, senior_citizen INT, "
    "partner STRING, dependents STRING, multiple_lines STRING, target INT"
)

PRICE_PREDICTIONS = _schema(
    "run_id STRING, fold INT, flat_id BIGINT, price BIGINT, predicted DOUBLE"
)

CHURN_PREDICTIONS = _schema(
    "run_id STRING, fold INT, user_id BIGINT, target INT, score DOUBLE, predicted INT"
)

# The wide listing table: a listing with its building (stored as ``flats_churn``).
WIDE_LISTINGS = T.StructType(
    [
        T.StructField("flat_id", T.LongType(), True),
        *_schema(
            "floor INT, apartment BOOLEAN, kitchen_area DOUBLE, living_area DOUBLE, rooms INT, "
            "studio BOOLEAN, total_area DOUBLE, price BIGINT, build_id BIGINT, build_year INT, "
            "build_type INT, latitude DOUBLE, longitude DOUBLE, ceiling_height DOUBLE, "
            "flats_count INT, floors_total INT, has_elevator BOOLEAN"
        ).fields,
    ]
)

# The cleaned listing table with its generated key (stored as ``clean_flats_churn``).
CLEAN_LISTINGS = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        *_schema(
            "floor INT, apartment INT, kitchen_area DOUBLE, living_area DOUBLE, rooms INT, "
            "studio INT, total_area DOUBLE, price BIGINT, build_year INT, build_type INT, "
            "latitude DOUBLE, longitude DOUBLE, ceiling_height DOUBLE, flats_count INT, "
            "floors_total INT, has_elevator INT"
        ).fields,
    ]
)

# Renaming from the listing and building columns to the wide table.
LISTING_RENAMES = [
    ("id", "flat_id"),
    ("floor", "floor"),
    ("is_apartment", "apartment"),
    ("kitchen_area", "kitchen_area"),
    ("living_area", "living_area"),
    ("rooms", "rooms"),
    ("studio", "studio"),
    ("total_area", "total_area"),
    ("price", "price"),
    ("building_id", "build_id"),
]
BUILDING_RENAMES = [
    ("build_year", "build_year"),
    ("building_type_int", "build_type"),
    ("latitude", "latitude"),
    ("longitude", "longitude"),
    ("ceiling_height", "ceiling_height"),
    ("flats_count", "flats_count"),
    ("floors_total", "floors_total"),
    ("has_elevator", "has_elevator"),
]
