"""Bring quarantined envelopes back: records whose headers lack a known topic or the bus id.

The broker's topic and the record key often still tell both. Each such record gets the headers
it should have had and goes through the ordinary decoder, so it is judged like any other. Usable
ones are upserted into their topics' keyed tables, where they never replace a newer row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.functions import protobuf_wire as wire
from evfleet.functions.timeparts import epoch_millis_to_time
from evfleet.operators import decode
from evfleet.operators import envelopes as env
from evfleet.operators.dictionary import Dictionary
from evfleet.operators.keyed_table import KeyedTable
from evfleet.plans.can import base_dictionary
from evfleet.session import run_folder
from evfleet.sources.envelopes import read_envelopes
from evfleet.streaming.ingest import TABLE_NAMES, IngestLayout, sensor_rows, table_rows

RECORD_KEY = ["broker_topic", "source_partition", "source_offset"]
OUTCOME_COLUMNS = [*RECORD_KEY, "topic", "bus_id", "outcome", "event_time"]
RECOVERED, NO_TOPIC, NO_BUS_ID = "recovered", "no_topic", "no_bus_id"


def completed_envelopes(envelopes: DataFrame) -> DataFrame:
    """Envelopes without a known topic or a bus id header, each once, with the headers that can be told."""
    lost = env.envelope_fields(envelopes, "key", "timestamp", "timestamp_type") \
        .where(F.col("pre_reason").isin(env.UNKNOWN_TOPIC, env.MISSING_BUS_ID)).dropDuplicates(RECORD_KEY)
    known = lambda c: F.when(F.col(c).isin(*wire.TOPICS), F.col(c))
    bus_id = F.coalesce("bus_id", F.make_valid_utf8(F.col("key").cast("string")))
    header = lambda key, value: F.struct(F.lit(key).alias("key"), value.cast("binary").alias("value"))
    headers = [header("mqtt_topic", F.coalesce(known("header_topic"), known("broker_topic"))), header("qos", F.lit("1"))]
    return lost.select(
        "key", "value", F.col("broker_topic").alias("topic"), F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"), "timestamp", "timestamp_type",
        F.when(bus_id.isNull(), F.array(*headers)).otherwise(F.array(*headers, header("sender_id", bus_id))).alias("headers"))


def outcomes(decoded: DataFrame) -> DataFrame:
    """What became of each record; ``event_time`` is the payload's, or its first frame's."""
    outcome = F.when(F.col("reason").isNull(), RECOVERED).when(F.col("reason") == env.UNKNOWN_TOPIC, NO_TOPIC) \
        .when(F.col("reason") == env.MISSING_BUS_ID, NO_BUS_ID).otherwise(F.col("reason"))
    millis = F.when(F.col("header_topic") == wire.FRAMES, F.get("frames", 0)["ts_ms"]).otherwise(F.col("ts_ms"))
    return decoded.select(*RECORD_KEY, F.col("header_topic").alias("topic"), "bus_id", outcome.alias("outcome"),
                          F.when(F.col("reason").isNull(), epoch_millis_to_time(millis)).alias("event_time"))


def recover(spark: SparkSession, envelopes: DataFrame, dictionary: Dictionary, root: str) -> DataFrame:
    """Recover what can be recovered into the ingest deployment at ``root``; returns the stored outcomes.

    The quarantine table stays as it is; the outcomes tell which of its records are back. A rerun
    writes the same keys again and so adds nothing.
    """
    layout = IngestLayout(spark, root)
    decoded = env.decode_envelopes(completed_envelopes(envelopes)).persist()
    try:
        usable = decoded.where("reason IS NULL")
        for topic in TABLE_NAMES:
            layout.table(topic).upsert(table_rows(topic, env.TOPIC_ROWS[topic](usable)))
        layout.sensor_table().upsert(sensor_rows(decode.with_signal_json(env.frames(usable), dictionary)))
        table = KeyedTable(spark, f"{layout.root}/tables/quarantine_recovery", RECORD_KEY, ["outcome"], OUTCOME_COLUMNS)
        table.upsert(outcomes(decoded))
    finally:
        decoded.unpersist()
    return table.read()


def quarantine_recovery(spark: SparkSession, root: str) -> DataFrame:
    return recover(spark, read_envelopes(spark, root), base_dictionary(spark, root), run_folder(spark, "quarantine_recovery"))
