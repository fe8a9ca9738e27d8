"""Keyed serving tables and the read queries a fleet dashboard issues.

Tables (key -> columns), last write by source sequence wins:

* bus_location   (bus_id, timestamp)         topic, lat, long
* driver_fatigue (bus_id, timestamp)         topic, status (absent = 0)
* seat_occupancy (bus_id, timestamp)         topic, seat_number as a sorted set of text

Reads filter on key columns before the merge, so a one-bus read scans only
that bus's row groups, and "newest n" reads keep n rows per bus per task
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.functions.timeparts import utc_date, utc_hour, utc_minute, utc_second
from evfleet.operators.keyed_table import KeyedTable
from evfleet.operators.latest import latest_by_key, top_n_per_group
from evfleet.session import run_folder
from evfleet.sources.tables import read_table

RECENT_ROWS = 10

LOCATION_COLUMNS = ["topic", "bus_id", "lat", "long", "timestamp"]
FATIGUE_COLUMNS = ["topic", "bus_id", "status", "timestamp"]
SEAT_COLUMNS = ["topic", "bus_id", "seat_number", "timestamp"]
KEY = ["bus_id", "timestamp"]


def seat_set(seats: str = "seat_number"):
    """Distinct seat numbers as decimal text, sorted as text; NULL becomes empty."""
    as_text = F.transform(F.coalesce(F.col(seats), F.array().cast("array<int>")), lambda x: x.cast("string"))
    return F.array_sort(F.array_distinct(as_text))


def location_rows(positions: DataFrame) -> DataFrame:
    return positions.where(F.col("bus_id").isNotNull()).select(*LOCATION_COLUMNS, "seq")


def fatigue_rows(fatigue: DataFrame) -> DataFrame:
    return fatigue.where(F.col("bus_id").isNotNull()).select(
        "topic", "bus_id", F.coalesce(F.col("status"), F.lit(0)).cast("int").alias("status"), "timestamp", "seq")


def seat_rows(seats: DataFrame) -> DataFrame:
    return seats.where(F.col("bus_id").isNotNull()).select(
        "topic", "bus_id", seat_set().alias("seat_number"), "timestamp", "seq")


def location_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, KEY, ["seq"], [*LOCATION_COLUMNS, "seq"])


def fatigue_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, KEY, ["seq"], [*FATIGUE_COLUMNS, "seq"])


def seat_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, KEY, ["seq"], [*SEAT_COLUMNS, "seq"])


def stored(rows: DataFrame) -> DataFrame:
    """Table content as the upsert leaves it: one row per (bus_id, timestamp)."""
    return latest_by_key(rows, KEY, ["seq"])


def newest_first(table: DataFrame, columns: list[str]) -> DataFrame:
    return table.select(*columns).orderBy("bus_id", F.col("timestamp").desc())


def newest_n(table: DataFrame, columns: list[str], n: int = RECENT_ROWS, newest: bool = True) -> DataFrame:
    """The first n rows by time, newest first (or oldest first); one bus already selected."""
    order = F.col("timestamp").desc() if newest else F.col("timestamp").asc()
    return table.select(*columns).orderBy(order).limit(n)


def recent_per_bus(table: DataFrame, n: int = RECENT_ROWS, newest: bool = True) -> DataFrame:
    """The first n rows of every bus by time, with their 1-based rank."""
    order = F.col("timestamp").desc() if newest else F.col("timestamp").asc()
    ranked = top_n_per_group(table.select(*LOCATION_COLUMNS), ["bus_id"], [order], n, "rank")
    return ranked.select(*LOCATION_COLUMNS, F.col("rank").cast("int"))


def as_json_records(table: DataFrame, columns: list[str]) -> DataFrame:
    """One JSON object per row, NULLs written as null, times as ISO-8601 UTC with millis."""
    fields = []
    for c in columns:
        dtype = dict(table.dtypes)[c]
        if dtype == "timestamp":
            millis = F.floor(F.pmod(F.unix_micros(c), F.lit(1_000_000)) / 1000)
            text = F.format_string("%sT%02d:%02d:%02d.%03dZ", utc_date(c).cast("string"), utc_hour(c), utc_minute(c),
                                   utc_second(c), millis)
            fields.append(F.when(F.col(c).isNotNull(), text).alias(c))
        else:
            fields.append(F.col(c))
    return table.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("record"))


def _by_bus(df: DataFrame, bus_id: str) -> DataFrame:
    return df.where(F.col("bus_id") == F.lit(bus_id))


# ---- registered queries ----

def locations_all(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the location archive into bus_location and serve it whole."""
    table = location_table(spark, f"{run_folder(spark, 'serving')}/bus_location")
    table.upsert(location_rows(read_table(spark, root, "bus_positions")))
    return newest_first(table.read(), LOCATION_COLUMNS)


def locations_by_bus(spark: SparkSession, root: str, bus_id: str = "EV-000000") -> DataFrame:
    rows = location_rows(_by_bus(read_table(spark, root, "bus_positions"), bus_id))
    return newest_first(stored(rows), LOCATION_COLUMNS)


def locations_by_topic(spark: SparkSession, root: str, topic: str = "bus_location") -> DataFrame:
    rows = location_rows(read_table(spark, root, "bus_positions"))
    return newest_first(stored(rows).where(F.col("topic") == F.lit(topic)), LOCATION_COLUMNS)


def recent_locations_fleet(spark: SparkSession, root: str) -> DataFrame:
    return recent_per_bus(stored(location_rows(read_table(spark, root, "bus_positions"))))


def serving_json_records(spark: SparkSession, root: str) -> DataFrame:
    return as_json_records(stored(location_rows(read_table(spark, root, "bus_positions"))), LOCATION_COLUMNS)


def fatigue_all(spark: SparkSession, root: str) -> DataFrame:
    table = fatigue_table(spark, f"{run_folder(spark, 'serving')}/driver_fatigue")
    table.upsert(fatigue_rows(read_table(spark, root, "fatigue_readings")))
    return newest_first(table.read(), FATIGUE_COLUMNS)


def fatigue_recent(spark: SparkSession, root: str, bus_id: str = "EV-000000") -> DataFrame:
    rows = fatigue_rows(_by_bus(read_table(spark, root, "fatigue_readings"), bus_id))
    return newest_n(stored(rows), FATIGUE_COLUMNS)


def fatigue_by_topic(spark: SparkSession, root: str, topic: str = "driver_fatigue_detection",
                     bus_id: str = "EV-000000") -> DataFrame:
    rows = fatigue_rows(_by_bus(read_table(spark, root, "fatigue_readings"), bus_id))
    return newest_n(stored(rows).where(F.col("topic") == F.lit(topic)), FATIGUE_COLUMNS)


def seats_all(spark: SparkSession, root: str) -> DataFrame:
    table = seat_table(spark, f"{run_folder(spark, 'serving')}/seat_occupancy")
    table.upsert(seat_rows(read_table(spark, root, "seat_readings")))
    return newest_first(table.read(), SEAT_COLUMNS)


def seats_recent(spark: SparkSession, root: str, bus_id: str = "EV-000000") -> DataFrame:
    rows = seat_rows(_by_bus(read_table(spark, root, "seat_readings"), bus_id))
    return newest_n(stored(rows), SEAT_COLUMNS)


def seats_by_topic(spark: SparkSession, root: str, topic: str = "seat_detection",
                   bus_id: str = "EV-000000") -> DataFrame:
    rows = seat_rows(_by_bus(read_table(spark, root, "seat_readings"), bus_id))
    return newest_n(stored(rows).where(F.col("topic") == F.lit(topic)), SEAT_COLUMNS)


# ---- reference SQL (DuckDB) ----

def _stored_sql(table: str, select: str) -> str:
    return f"""
SELECT {select} FROM (
  SELECT *, row_number() OVER (PARTITION BY bus_id, "timestamp" ORDER BY seq DESC) AS rn
  FROM {table} WHERE bus_id IS NOT NULL) WHERE rn = 1"""


LOCATION_TABLE_SQL = _stored_sql("bus_positions", 'topic, bus_id, lat, long, "timestamp"')
FATIGUE_TABLE_SQL = _stored_sql("fatigue_readings", 'topic, bus_id, coalesce(status, 0)::INT AS status, "timestamp"')
SEAT_TABLE_SQL = _stored_sql(
    "seat_readings",
    "topic, bus_id, list_sort(list_distinct(CAST(coalesce(seat_number, []::INT[]) AS VARCHAR[]))) "
    "AS seat_number, \"timestamp\"")

LOCATIONS_ALL_SQL = f"SELECT * FROM ({LOCATION_TABLE_SQL}) ORDER BY bus_id, \"timestamp\" DESC"
LOCATIONS_BY_BUS_SQL = f"SELECT * FROM ({LOCATION_TABLE_SQL}) WHERE bus_id = 'EV-000000' ORDER BY \"timestamp\" DESC"
LOCATIONS_BY_TOPIC_SQL = f"SELECT * FROM ({LOCATION_TABLE_SQL}) WHERE topic = 'bus_location' ORDER BY bus_id, \"timestamp\" DESC"
RECENT_LOCATIONS_FLEET_SQL = f"""
SELECT topic, bus_id, lat, long, "timestamp", rank::INT AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY bus_id ORDER BY "timestamp" DESC) AS rank
  FROM ({LOCATION_TABLE_SQL})) WHERE rank <= 10
"""
FATIGUE_ALL_SQL = f"SELECT * FROM ({FATIGUE_TABLE_SQL}) ORDER BY bus_id, \"timestamp\" DESC"
FATIGUE_RECENT_SQL = f"SELECT * FROM ({FATIGUE_TABLE_SQL}) WHERE bus_id = 'EV-000000' ORDER BY \"timestamp\" DESC LIMIT 10"
FATIGUE_BY_TOPIC_SQL = f"""SELECT * FROM ({FATIGUE_TABLE_SQL})
WHERE bus_id = 'EV-000000' AND topic = 'driver_fatigue_detection' ORDER BY "timestamp" DESC LIMIT 10"""
SEATS_ALL_SQL = f"SELECT * FROM ({SEAT_TABLE_SQL}) ORDER BY bus_id, \"timestamp\" DESC"
SEATS_RECENT_SQL = f"SELECT * FROM ({SEAT_TABLE_SQL}) WHERE bus_id = 'EV-000000' ORDER BY \"timestamp\" DESC LIMIT 10"
SEATS_BY_TOPIC_SQL = f"""SELECT * FROM ({SEAT_TABLE_SQL})
WHERE bus_id = 'EV-000000' AND topic = 'seat_detection' ORDER BY "timestamp" DESC LIMIT 10"""
