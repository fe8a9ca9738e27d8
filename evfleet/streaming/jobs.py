"""Stream-fed jobs over the reading archives.

* seat_totals          – seat counts per reading, upserted into total_seat_bus
* archive_seats_by_time – seat readings archived by UTC year/month/day
* fatigue_windows      – one-minute tumbling windows of driver fatigue
* mileage_incremental  – daily and per-bus mileage recomputed for touched bus-days
* republish_can_signals – decoded frames republished with MQTT bridge headers

Windowed fatigue is kept as per-batch partial sums (sum of statuses, sample
count) merged on read, instead of streaming state: late rows simply add to
their window, nothing is dropped for lateness, and no state grows without
bound inside the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from evfleet.functions.timeparts import utc_date, utc_parts
from evfleet.operators import decode
from evfleet.operators.dictionary import fold_dictionary
from evfleet.operators.keyed_table import AdditiveTable, KeyedTable
from evfleet.plans import fleet, mileage
from evfleet.session import run_folder
from evfleet.sources.tables import read_table, stream_table
from evfleet.streaming.ingest import outbound_records
from evfleet.streaming.runner import read_batches, run_to_end, start_batches, write_batch


def _checkpoint(folder: str) -> str:
    return f"{folder}/_checkpoint"


# ---- seat totals ----

SEAT_TOTAL_SCHEMA = "seq bigint, bus_id string, timestamp timestamp, total_seat int"
SEAT_TOTAL_COLUMNS = ["seq", "bus_id", "timestamp", "total_seat"]


def start_seat_totals(spark: SparkSession, seats: DataFrame, folder: str, processing_time: str | None = None):
    table = KeyedTable(spark, f"{folder}/total_seat_bus", ["bus_id", "timestamp"], ["seq"], SEAT_TOTAL_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("bus_id").isNotNull()).select(
            "seq", "bus_id", "timestamp", fleet.seat_count().alias("total_seat")).persist()
        try:
            write_batch(rows, f"{folder}/rows", batch_id)
            table.upsert(rows, batch_id=batch_id)
        finally:
            rows.unpersist()

    return start_batches(seats, handle, _checkpoint(folder), processing_time=processing_time)


def seat_totals(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "seat_totals")
    run_to_end(start_seat_totals(spark, stream_table(spark, root, "seat_readings"), folder))
    return read_batches(spark, f"{folder}/rows", SEAT_TOTAL_SCHEMA, SEAT_TOTAL_COLUMNS)


# ---- seat archive by calendar parts ----

SEAT_ARCHIVE_COLUMNS = ["seq", "topic", "bus_id", "seat_number", "timestamp", "year", "month", "day"]


def start_archive_by_time(stream: DataFrame, folder: str, grain: str = "day", processing_time: str | None = None):
    """File sink partitioned by UTC calendar parts of ``timestamp`` down to ``grain``
    (day by default: finer grains write many small files); exactly-once through
    the sink's commit log."""
    parts = utc_parts("timestamp", grain)
    names = [p for p in ("year", "month", "day", "hour", "minute", "second")][: len(parts)]
    writer = (stream.select(*stream.columns, *parts).writeStream.format("parquet")
              .option("path", f"{folder}/archive").option("checkpointLocation", _checkpoint(folder))
              .partitionBy(*names))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def start_seat_archive(seats: DataFrame, folder: str, processing_time: str | None = None):
    return start_archive_by_time(seats.select("seq", "topic", "bus_id", "seat_number", "timestamp"), folder,
                                 "day", processing_time)


def archive_seats_by_time(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "archive_seats_by_time")
    run_to_end(start_seat_archive(stream_table(spark, root, "seat_readings"), folder))
    schema = read_table(spark, root, "seat_readings").schema
    for part in ("year", "month", "day"):
        schema = schema.add(part, IntegerType())
    return spark.read.schema(schema).parquet(f"{folder}/archive").select(*SEAT_ARCHIVE_COLUMNS)


# ---- fatigue windows ----

def fatigue_window_partials(fatigue: DataFrame) -> DataFrame:
    """Per bus and one-minute window: sum of statuses (missing = 0) and sample count."""
    w = F.window("timestamp", "1 minute")
    return fatigue.groupBy("bus_id", w.alias("w")).agg(
        F.sum(F.coalesce(F.col("status"), F.lit(0)).cast("bigint")).alias("status_sum"),
        F.count(F.lit(1)).alias("samples"),
    ).select("bus_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "status_sum", "samples")


def fatigue_window_table(spark: SparkSession, folder: str) -> AdditiveTable:
    return AdditiveTable(spark, f"{folder}/partials", ["bus_id", "window_start", "window_end"],
                         ["status_sum", "samples"])


def start_fatigue_windows(spark: SparkSession, fatigue: DataFrame, folder: str,
                          processing_time: str | None = None, compact_every: int | None = None):
    """Per micro-batch, add its window partial sums; fold them every ``compact_every`` batches."""
    table = fatigue_window_table(spark, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(fatigue_window_partials(batch), batch_id=batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact()

    return start_batches(fatigue, handle, _checkpoint(folder), processing_time=processing_time)


def read_fatigue_windows(spark: SparkSession, folder: str) -> DataFrame:
    merged = fatigue_window_table(spark, folder).read()
    return merged.select("bus_id", "window_start", "window_end",
                         (F.col("status_sum") / F.col("samples")).alias("avg_status"), "samples")


def fatigue_windows(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "fatigue_windows")
    run_to_end(start_fatigue_windows(spark, stream_table(spark, root, "fatigue_readings"), folder))
    return read_fatigue_windows(spark, folder)


# ---- incremental mileage ----

SEEN_SCHEMA = "seq bigint, topic string, bus_id string, lat double, long double, timestamp timestamp, " \
              "date date, batch_id bigint"


#: Micro-batches after which the mileage tables' upserts are folded into one.
MILEAGE_COMPACT_EVERY = 50


def start_mileage_incremental(spark: SparkSession, positions: DataFrame, folder: str,
                              processing_time: str | None = None, compact_every: int | None = MILEAGE_COMPACT_EVERY):
    """Per micro-batch: store its fixes, recompute only the bus-days it touched, upsert them,
    then move the totals of its buses by what these days changed.

    Fixes are stored as ``seen/date=<d>/batch_id=<n>/``, written with dynamic partition
    overwrite: a replayed batch replaces only its own folders. The daily table has a folder per
    date too, so a batch reads the dates it touches and no others. Differences are taken
    from the tables as they were before the batch, which makes a replay give the same totals.
    """
    day_table = KeyedTable(spark, f"{folder}/total_mileage_day", ["bus_id", "date"], ["date"], mileage.DAILY_COLUMNS, ["date"])
    bus_table = KeyedTable(spark, f"{folder}/total_mileage_bus", ["bus_id"], ["bus_id"], [*mileage.TOTAL_COLUMNS, "days"])
    seen_root = f"{folder}/seen"
    exact = lambda km: F.coalesce(F.col(km).cast(mileage.LEG_SUM_TYPE), F.lit(0))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if compact_every and batch_id and batch_id % compact_every == 0:
            day_table.compact(before=batch_id)
            bus_table.compact(before=batch_id)
        fixes = batch.where(F.col("bus_id").isNotNull()).select(
            "seq", "topic", "bus_id", "lat", "long", "timestamp",
            utc_date("timestamp").alias("date"), F.lit(batch_id).cast("bigint").alias("batch_id"))
        fixes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("date", "batch_id").parquet(seen_root)
        seen = spark.read.schema(SEEN_SCHEMA).parquet(seen_root)
        touched = seen.where(F.col("batch_id") == F.lit(batch_id)).select("bus_id", "date").distinct()
        # One value per calendar day at most, which prunes the folders of all other days.
        dates = F.col("date").isin([r["date"] for r in touched.select("date").distinct().collect()])
        of_touched = lambda rows: rows.where(dates).join(touched, ["bus_id", "date"], "left_semi")

        day_table.upsert(mileage.daily_mileage(mileage.trip_legs(of_touched(seen).drop("date", "batch_id"))), batch_id=batch_id)
        now = of_touched(day_table.read())
        earlier = of_touched(day_table.read(before=batch_id, default=now))
        known = F.col("day_km").isNotNull().cast("bigint")
        changes = now.select("bus_id", exact("day_km").alias("km"), known.alias("days")).unionByName(
            earlier.select("bus_id", (-exact("day_km")).alias("km"), (-known).alias("days")))
        before = bus_table.read(before=batch_id, default=changes.select("bus_id", F.lit(0.0).alias("total_km"), "days"))
        totals = before.join(touched, "bus_id", "left_semi").select("bus_id", exact("total_km").alias("km"), "days")
        moved = totals.unionByName(changes).groupBy("bus_id").agg(F.sum("km").alias("km"), F.sum("days").alias("days"))
        bus_table.upsert(moved.select("bus_id", F.when(F.col("days") > 0, F.col("km").cast("double")).alias("total_km"), "days"),
                         batch_id=batch_id)

    return start_batches(positions, handle, _checkpoint(folder), processing_time=processing_time)


def mileage_incremental(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "mileage_incremental")
    run_to_end(start_mileage_incremental(spark, stream_table(spark, root, "bus_positions"), folder))
    day_table, _ = mileage.mileage_tables(spark, folder)
    return day_table.read().orderBy("bus_id", "date")


# ---- republished signals ----

REPUBLISH_COLUMNS = ["seq", "out_topic", "header_keys", "sender", "value", "timestamp"]


def start_republish(frames: DataFrame, dictionary, folder: str, kafka_servers: str | None = None,
                    processing_time: str | None = None):
    """Outbound records to Kafka (topic canbus_data) when servers are given, else to Parquet."""
    records = outbound_records(decode.with_signal_json(frames, dictionary))
    if kafka_servers:
        out = records.select(F.col("out_topic").alias("topic"), F.col("sender").cast("binary").alias("key"),
                             F.col("value").cast("binary").alias("value"), "headers")
        writer = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
                  .option("checkpointLocation", _checkpoint(folder)))
    else:
        writer = (records.select(*REPUBLISH_COLUMNS, "headers").writeStream.format("parquet")
                  .option("path", f"{folder}/outbound").option("checkpointLocation", _checkpoint(folder)))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def republish_can_signals(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "republish_can_signals")
    dictionary = fold_dictionary(read_table(spark, root, "can_messages"), read_table(spark, root, "can_signals"))
    run_to_end(start_republish(stream_table(spark, root, "can_frames"), dictionary, folder))
    return spark.read.parquet(f"{folder}/outbound").select(*REPUBLISH_COLUMNS)


# ---- reference SQL (DuckDB) for the final content of each job ----

SEAT_TOTALS_SQL = """
SELECT seq, bus_id, "timestamp", coalesce(len(seat_number), 0)::INT AS total_seat
FROM seat_readings WHERE bus_id IS NOT NULL
"""

ARCHIVE_SEATS_BY_TIME_SQL = """
SELECT seq, topic, bus_id, seat_number, "timestamp",
       year(timezone('UTC', "timestamp"))::INT AS year, month(timezone('UTC', "timestamp"))::INT AS month,
       day(timezone('UTC', "timestamp"))::INT AS day
FROM seat_readings
"""

FATIGUE_WINDOWS_SQL = """
SELECT bus_id, time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE AS window_end,
       avg(coalesce(status, 0)) AS avg_status, count(*) AS samples
FROM fatigue_readings
GROUP BY ALL
"""
