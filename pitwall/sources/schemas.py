"""Declared schemas of the landing feeds and the lineage columns.

Feeds are always read with these schemas, never inferred: inference costs a
pass over the data and lets a bad file silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
INT = T.IntegerType()
DBL = T.DoubleType()

CIRCUITS = T.StructType(
    [
        T.StructField("circuitId", STR),
        T.StructField("url", STR),
        T.StructField("circuitName", STR),
        T.StructField("lat", DBL),
        T.StructField("long", DBL),
        T.StructField("locality", STR),
        T.StructField("country", STR),
    ]
)

RACES = T.StructType(
    [
        T.StructField("season", STR),
        T.StructField("round", INT),
        T.StructField("url", STR),
        T.StructField("raceName", STR),
        T.StructField("date", T.DateType()),
        T.StructField("circuitId", STR),
    ]
)

CONSTRUCTORS = T.StructType(
    [
        T.StructField("_corrupt_record", STR),
        T.StructField("constructorId", STR),
        T.StructField("dateOfBirth", STR),
        T.StructField("driverId", STR),
        T.StructField("name", STR),
        T.StructField("nationality", STR),
        T.StructField("url", STR),
    ]
)

DRIVER_NAME = T.StructType(
    [T.StructField("givenName", STR), T.StructField("familyName", STR)]
)

DRIVERS = T.StructType(
    [
        T.StructField("_corrupt_record", STR),
        T.StructField("constructorId", STR),
        T.StructField("dateOfBirth", STR),
        T.StructField("driverId", STR),
        T.StructField("name", DRIVER_NAME),
        T.StructField("nationality", STR),
        T.StructField("url", STR),
    ]
)

RESULTS = T.StructType(
    [
        T.StructField("constructorId", STR),
        T.StructField("date", STR),
        T.StructField("driverId", STR),
        T.StructField("grid", INT),
        T.StructField("laps", INT),
        T.StructField("number", INT),
        T.StructField("points", T.FloatType()),
        T.StructField("position", INT),
        T.StructField("positionText", STR),
        T.StructField("raceName", STR),
        T.StructField("round", INT),
        T.StructField("season", INT),
        T.StructField("status", STR),
        T.StructField("url", STR),
    ]
)

# Sprints arrive with exactly the results layout.
SPRINTS = RESULTS

LOOKUP = T.StructType([T.StructField("nationality", STR), T.StructField("region", STR)])

LINEAGE = ["ingestion_timestamp", "source_file"]

# Feed name -> declared schema.
FEED_SCHEMAS = {
    "circuits": CIRCUITS,
    "races": RACES,
    "constructors": CONSTRUCTORS,
    "drivers": DRIVERS,
    "results": RESULTS,
    "sprints": SPRINTS,
}

# Business key of each bronze feed, in landing field names.
FEED_KEYS = {
    "circuits": ["circuitId"],
    "races": ["season", "round"],
    "constructors": ["constructorId"],
    "drivers": ["driverId"],
    "results": ["season", "round", "driverId", "constructorId"],
    "sprints": ["season", "round", "driverId", "constructorId"],
}

FEEDS = list(FEED_SCHEMAS)


def feed_columns(feed: str) -> list[str]:
    """Field names of a feed, in declared order."""
    return FEED_SCHEMAS[feed].fieldNames()
