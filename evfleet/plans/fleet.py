"""Fleet analytics over the reading archives: driver fatigue, crowdedness,
latest positions, a per-bus status line and hourly fleet activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.functions.timeparts import MICROS_PER_HOUR, truncate_micros, utc_date, utc_parts
from evfleet.operators.archive import rewrite_in_place
from evfleet.operators.latest import latest_by_key
from evfleet.operators.sequence import running_count, with_previous
from evfleet.sources.tables import READING_TABLES, read_table

MINUTE_PARTS = ["year", "month", "day", "hour", "minute"]


def fill_fatigue_status(fatigue: DataFrame) -> DataFrame:
    """A missing status is an absent protobuf field, i.e. 0."""
    return fatigue.withColumn("status", F.coalesce(F.col("status"), F.lit(0)).cast("int"))


def fatigue_at_grain(fatigue: DataFrame, grain: str = "second") -> DataFrame:
    """bus_id, status and UTC calendar parts down to ``grain``; one row per reading."""
    filled = fill_fatigue_status(fatigue)
    return filled.select("bus_id", "status", *utc_parts("timestamp", grain))


def fatigue_per_minute(fatigue: DataFrame) -> DataFrame:
    """Mean status and sample count per bus and UTC calendar minute.

    Ordered by bus ascending, then by time descending.
    """
    parts = fatigue_at_grain(fatigue, "minute")
    return (
        parts.groupBy("bus_id", *MINUTE_PARTS)
        .agg(F.avg("status").alias("avg_status"), F.count(F.lit(1)).alias("samples"))
        .orderBy(F.col("bus_id").asc_nulls_last(), *[F.col(p).desc() for p in MINUTE_PARTS])
    )


def seat_count(seats: str = "seat_number"):
    """Entries of the seat list, repeats included; 0 for NULL or empty."""
    # array_size gives NULL for NULL in every session; size may give -1.
    return F.coalesce(F.array_size(F.col(seats)), F.lit(0)).cast("int")


def seat_counts(seat_readings: DataFrame) -> DataFrame:
    return seat_readings.withColumn("total_seat", seat_count())


def daily_crowdedness(seat_readings: DataFrame) -> DataFrame:
    """Mean seat count per bus and UTC date; each reading weighs equally."""
    return (
        seat_readings.select("bus_id", utc_date("timestamp").alias("date"), seat_count().alias("n"))
        .groupBy("bus_id", "date")
        .agg(F.avg("n").alias("crowdedness"))
        .orderBy("date", F.col("bus_id").asc_nulls_last())
    )


def seat_usage(seat_readings: DataFrame) -> DataFrame:
    """Per bus, UTC day and seat number: readings that report the seat occupied
    (a seat listed twice in one reading counts once), and that count's share of
    the bus-day's readings. Replays count like any reading; NULL bus_id is a group.

    Both counts aggregate map-side; a bus-day's readings are never gathered.
    """
    readings = seat_readings.select("bus_id", utc_date("timestamp").alias("date"), "seat_number")
    per_day = readings.groupBy("bus_id", "date").agg(F.count(F.lit(1)).alias("_readings"))
    seats = readings.select("bus_id", "date", F.explode(F.array_distinct("seat_number")).alias("seat_number"))
    used = seats.groupBy("bus_id", "date", "seat_number").agg(F.count(F.lit(1)).alias("readings"))
    joined = used.join(per_day, [used.bus_id.eqNullSafe(per_day.bus_id), used.date == per_day.date])
    return joined.select(used.bus_id, used.date, "seat_number", "readings",
                         (F.col("readings") / F.col("_readings")).alias("share"))


def latest_position_per_bus(positions: DataFrame) -> DataFrame:
    """Each bus's newest fix by event time, ties by source sequence."""
    fixes = positions.where(F.col("bus_id").isNotNull()).select("bus_id", "timestamp", "lat", "long", "seq")
    return latest_by_key(fixes, ["bus_id"], ["timestamp", "seq"])


def bus_status_snapshot(positions: DataFrame, fatigue: DataFrame, seats: DataFrame) -> DataFrame:
    """One line per bus: latest position, fatigue verdict and seat count.

    Each side is reduced to one row per bus before joining, so the joins run
    on fleet-sized inputs, co-partitioned on bus_id.
    """
    pos = latest_by_key(
        positions.where(F.col("bus_id").isNotNull()).select("bus_id", "timestamp", "seq", "lat", "long"),
        ["bus_id"], ["timestamp", "seq"],
    ).select("bus_id", F.col("timestamp").alias("position_time"), "lat", "long")
    fat = latest_by_key(
        fatigue.where(F.col("bus_id").isNotNull()).select("bus_id", "timestamp", "seq", "status"),
        ["bus_id"], ["timestamp", "seq"],
    ).select("bus_id", F.col("timestamp").alias("fatigue_time"),
             F.coalesce(F.col("status"), F.lit(0)).cast("int").alias("fatigue_status"))
    seat = latest_by_key(
        seats.where(F.col("bus_id").isNotNull()).select("bus_id", "timestamp", "seq", seat_count().alias("seat_count")),
        ["bus_id"], ["timestamp", "seq"],
    ).select("bus_id", F.col("timestamp").alias("seat_time"), "seat_count")
    return (
        pos.join(fat, "bus_id", "full_outer").join(seat, "bus_id", "full_outer")
        .select("bus_id", "position_time", "lat", "long", "fatigue_time", "fatigue_status", "seat_time", "seat_count")
    )


def fatigue_alerts(fatigue: DataFrame) -> DataFrame:
    """Fatigue episodes: maximal runs of consecutive non-zero verdicts per bus.

    Readings of a bus are taken in (timestamp, seq) order, replays once; a
    missing status is 0. One row per episode: bus_id, episode_no (1-based per
    bus), start_time, end_time, readings, peak_status (largest code seen).
    Pairing and numbering run over hourly slices of each bus's history.
    """
    readings = fill_fatigue_status(fatigue.where(F.col("bus_id").isNotNull()).dropDuplicates(["seq"])) \
        .select("bus_id", "timestamp", "seq", "status")
    slice_of = truncate_micros("timestamp", MICROS_PER_HOUR)
    paired = with_previous(readings, ["bus_id"], ["timestamp", "seq"], ["status"], slice_of)
    alert = F.col("status") != 0
    opens = alert & (F.col("prev").isNull() | (F.col("prev.status") == 0))
    numbered = running_count(paired, ["bus_id"], ["timestamp", "seq"], opens, slice_of, "episode_no")
    return numbered.where(alert).groupBy("bus_id", "episode_no").agg(
        F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("readings"), F.max("status").alias("peak_status"))


def deduplicate_by_seq(readings: DataFrame) -> DataFrame:
    """One row per source record: rows sharing ``seq`` are identical replays."""
    return readings.dropDuplicates(["seq"])


def compact_position_archive(spark: SparkSession, path: str) -> str:
    """Rewrite the location archive at ``path`` without replayed copies.

    The compacted copy is written completely before it replaces the archive;
    the previous archive is kept aside and its location returned.
    """
    return rewrite_in_place(spark, path, deduplicate_by_seq)


def active_buses_per_hour(tables: list[DataFrame], relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting buses per UTC hour across reading tables.

    HyperLogLog sketches merge map-side, so an hour with many readings costs
    one small sketch per task rather than a shuffle of its bus ids.
    """
    hours = None
    for t in tables:
        part = t.where(F.col("bus_id").isNotNull()).select(
            truncate_micros("timestamp", MICROS_PER_HOUR).alias("hour_start"), "bus_id")
        hours = part if hours is None else hours.unionByName(part)
    return hours.groupBy("hour_start").agg(
        F.approx_count_distinct("bus_id", relative_sd).alias("active_buses"))


# ---- registered queries: (spark, table root) -> DataFrame ----

def fatigue_per_minute_query(spark: SparkSession, root: str) -> DataFrame:
    return fatigue_per_minute(read_table(spark, root, "fatigue_readings"))


def fatigue_calendar_parts_query(spark: SparkSession, root: str) -> DataFrame:
    return fatigue_at_grain(read_table(spark, root, "fatigue_readings"), "second")


def daily_crowdedness_query(spark: SparkSession, root: str) -> DataFrame:
    return daily_crowdedness(read_table(spark, root, "seat_readings"))


def latest_position_per_bus_query(spark: SparkSession, root: str) -> DataFrame:
    return latest_position_per_bus(read_table(spark, root, "bus_positions"))


def bus_status_snapshot_query(spark: SparkSession, root: str) -> DataFrame:
    return bus_status_snapshot(read_table(spark, root, "bus_positions"),
                               read_table(spark, root, "fatigue_readings"),
                               read_table(spark, root, "seat_readings"))


def fatigue_alerts_query(spark: SparkSession, root: str) -> DataFrame:
    return fatigue_alerts(read_table(spark, root, "fatigue_readings"))


def seat_usage_query(spark: SparkSession, root: str) -> DataFrame:
    return seat_usage(read_table(spark, root, "seat_readings"))


def active_buses_per_hour_query(spark: SparkSession, root: str) -> DataFrame:
    return active_buses_per_hour([read_table(spark, root, t) for t in READING_TABLES])


# ---- reference SQL (DuckDB) ----

_UTC = "timezone('UTC', \"timestamp\")"

FATIGUE_PER_MINUTE_SQL = f"""
SELECT bus_id, year({_UTC})::INT AS year, month({_UTC})::INT AS month, day({_UTC})::INT AS day,
       hour({_UTC})::INT AS hour, minute({_UTC})::INT AS minute,
       avg(coalesce(status, 0)) AS avg_status, count(*) AS samples
FROM fatigue_readings
GROUP BY ALL
ORDER BY bus_id NULLS LAST, year DESC, month DESC, day DESC, hour DESC, minute DESC
"""

FATIGUE_CALENDAR_PARTS_SQL = f"""
SELECT bus_id, coalesce(status, 0)::INT AS status,
       year({_UTC})::INT AS year, month({_UTC})::INT AS month, day({_UTC})::INT AS day,
       hour({_UTC})::INT AS hour, minute({_UTC})::INT AS minute, second({_UTC})::INT AS second
FROM fatigue_readings
"""

DAILY_CROWDEDNESS_SQL = f"""
SELECT bus_id, CAST({_UTC} AS DATE) AS date,
       avg(coalesce(len(seat_number), 0)) AS crowdedness
FROM seat_readings
GROUP BY ALL
ORDER BY date, bus_id NULLS LAST
"""

LATEST_POSITION_SQL = """
SELECT bus_id, "timestamp", lat, long, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY bus_id ORDER BY "timestamp" DESC, seq DESC) AS rn
  FROM bus_positions WHERE bus_id IS NOT NULL) WHERE rn = 1
"""

BUS_STATUS_SNAPSHOT_SQL = """
WITH p AS (SELECT bus_id, "timestamp" AS position_time, lat, long FROM (
    SELECT *, row_number() OVER (PARTITION BY bus_id ORDER BY "timestamp" DESC, seq DESC) rn
    FROM bus_positions WHERE bus_id IS NOT NULL) WHERE rn = 1),
f AS (SELECT bus_id, "timestamp" AS fatigue_time, coalesce(status, 0)::INT AS fatigue_status FROM (
    SELECT *, row_number() OVER (PARTITION BY bus_id ORDER BY "timestamp" DESC, seq DESC) rn
    FROM fatigue_readings WHERE bus_id IS NOT NULL) WHERE rn = 1),
s AS (SELECT bus_id, "timestamp" AS seat_time, coalesce(len(seat_number), 0)::INT AS seat_count FROM (
    SELECT *, row_number() OVER (PARTITION BY bus_id ORDER BY "timestamp" DESC, seq DESC) rn
    FROM seat_readings WHERE bus_id IS NOT NULL) WHERE rn = 1),
b AS (SELECT bus_id FROM p UNION SELECT bus_id FROM f UNION SELECT bus_id FROM s)
SELECT b.bus_id, position_time, lat, long, fatigue_time, fatigue_status, seat_time, seat_count
FROM b LEFT JOIN p USING (bus_id) LEFT JOIN f USING (bus_id) LEFT JOIN s USING (bus_id)
"""

DEDUPLICATE_POSITIONS_SQL = """
SELECT DISTINCT seq, topic, bus_id, lat, long, "timestamp" FROM bus_positions
"""

FATIGUE_ALERTS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (seq) bus_id, "timestamp", seq, coalesce(status, 0) AS status
  FROM fatigue_readings WHERE bus_id IS NOT NULL
), p AS (
  SELECT *, lag(status) OVER (PARTITION BY bus_id ORDER BY "timestamp", seq) AS ps FROM r
), n AS (
  SELECT *, sum(CASE WHEN status <> 0 AND (ps IS NULL OR ps = 0) THEN 1 ELSE 0 END)
            OVER (PARTITION BY bus_id ORDER BY "timestamp", seq, (status <> 0 AND (ps IS NULL OR ps = 0)) DESC
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS episode_no
  FROM p
)
SELECT bus_id, episode_no::BIGINT AS episode_no, min("timestamp") AS start_time, max("timestamp") AS end_time,
       count(*) AS readings, max(status) AS peak_status
FROM n WHERE status <> 0 GROUP BY bus_id, episode_no
"""

SEAT_USAGE_SQL = """
WITH r AS (
  SELECT bus_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date, seat_number FROM seat_readings
), d AS (
  SELECT bus_id, date, count(*) AS n FROM r GROUP BY ALL
), u AS (
  SELECT bus_id, date, s AS seat_number, count(*) AS readings
  FROM (SELECT bus_id, date, unnest(list_distinct(seat_number)) AS s FROM r) GROUP BY ALL
)
SELECT u.bus_id, u.date, u.seat_number, u.readings, u.readings / d.n AS share
FROM u JOIN d ON u.bus_id IS NOT DISTINCT FROM d.bus_id AND u.date = d.date
"""
