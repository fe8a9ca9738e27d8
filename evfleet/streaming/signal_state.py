"""Latest value of every signal per bus, kept from the republished signal stream.

Records carry the sender in a header and one JSON object of signals, as
``ingest.outbound_records`` writes them. Each micro-batch is reduced to its newest
reading per signal and upserted into a keyed table, where the newest record wins: a late
record never replaces a newer one, and replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.operators.envelopes import header_text
from evfleet.operators.keyed_table import KeyedTable
from evfleet.streaming.runner import start_batches

SENDER_HEADER = "MqttSenderClientId"
NAME_MEMBER = "MessageName"
STATE_KEY = ["bus_id", "message_name", "signal_name"]
STATE_COLUMNS = [*STATE_KEY, "timestamp", "number", "label"]
#: Micro-batches after which the table's upserts are folded into one.
COMPACT_EVERY = 20


def signal_readings(records: DataFrame) -> DataFrame:
    """One row per signal in each record: the state's columns and ``seq``.

    Members of any name are signals, but for ``MessageName``. A number goes to ``number``, a text to
    ``label``. Records without a sender or a value are skipped.
    """
    members = F.from_json(F.col("value").cast("string"), "map<string,variant>")
    found = records.select(header_text(SENDER_HEADER).alias("bus_id"), "timestamp", "seq", members.alias("members")) \
        .where("bus_id IS NOT NULL AND members IS NOT NULL")
    name = F.try_variant_get(F.try_element_at("members", F.lit(NAME_MEMBER)), "$", "string")
    each = found.select("bus_id", name.alias("message_name"), "timestamp", "seq", F.explode("members").alias("signal_name", "member")) \
        .where(F.col("signal_name") != NAME_MEMBER)
    is_text = F.schema_of_variant("member") == "STRING"
    return each.select(*STATE_KEY, "timestamp", "seq", F.when(~is_text, F.try_variant_get("member", "$", "double")).alias("number"),
                       F.when(is_text, F.try_variant_get("member", "$", "string")).alias("label"))


def signal_state_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/signal_state", STATE_KEY, ["timestamp", "seq"], [*STATE_COLUMNS, "seq"])


def start_signal_state(spark: SparkSession, records: DataFrame, folder: str, processing_time: str | None = None,
                       compact_every: int | None = COMPACT_EVERY):
    """Keep ``signal_state_table(spark, folder)`` current from a stream of ``headers, value, timestamp, seq``."""
    table = signal_state_table(spark, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(signal_readings(batch), batch_id=batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact()

    return start_batches(records, handle, f"{folder}/_checkpoint", processing_time=processing_time)


def read_signal_state(spark: SparkSession, folder: str) -> DataFrame:
    return signal_state_table(spark, folder).read().select(*STATE_COLUMNS)
