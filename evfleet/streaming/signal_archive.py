"""The archive of decoded signal values, and its correction after a dictionary update.

Values lie in ``archive/revision=<r>/batch_id=<n>/date=<d>/message_name=<m>/``. Beside
them, ``definitions/`` says which definition of each message the archive follows and since
which revision. A value counts if it was decoded in that revision or a later one.

A correction decodes only the messages whose definition changed, writes them as the next
revision, and then writes its definitions. That last step is one small file, so readers see
the archive either as it was or corrected, and a correction that was cut short is simply run
again. Files of all other messages are neither read nor written. Superseded files stay, so an
earlier state can be restored; remove them by your storage's own rules of retention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.functions.j1939 import lookup_key
from evfleet.functions.timeparts import utc_date
from evfleet.operators import decode
from evfleet.operators.dictionary import SIGNAL_FIELDS, Dictionary, fold_dictionary, guarded_broadcast
from evfleet.plans.can import SIGNAL_ARCHIVE_SQL
from evfleet.plans.dictionary import LAYERED_TABLES_SQL, layered_dictionary
from evfleet.session import run_folder
from evfleet.sources.tables import read_table, stream_table
from evfleet.streaming.runner import read_batches, run_to_end, start_batches, write_batch

SIGNAL_ARCHIVE_COLUMNS = ["seq", "bus_id", "timestamp", "date", "can_id", "message_name", "signal_name",
                          "raw", "value", "label", "unit"]
SIGNAL_ARCHIVE_SCHEMA = ("seq bigint, bus_id string, timestamp timestamp, can_id bigint, signal_name string, "
                         "raw decimal(20,0), value double, label string, unit string, revision bigint, date date, "
                         "message_name string")
DEFINITION_SCHEMA = "frame_id bigint, definition string, since bigint, revision bigint"
#: Batch number of a correction's rows; micro-batches count from 0.
CORRECTION_BATCH = -1
#: What an archived value depends on; the declared range is not part of it.
DEFINING_FIELDS = [f for f in SIGNAL_FIELDS if f not in ("minimum", "maximum", "labels")]


def definitions(dictionary: Dictionary) -> DataFrame:
    """``frame_id, definition``: a digest of each message's name, length and signals, in any order."""
    signal = lambda s: F.to_json(F.struct(*[s[f].alias(f) for f in DEFINING_FIELDS],
                                          F.array_sort(F.map_entries(s["labels"])).alias("labels")))
    whole = F.to_json(F.struct("message_name", "length", F.array_sort(F.transform("signals", signal)).alias("signals")))
    return dictionary.messages.select(F.col("frame_id").cast("bigint").alias("frame_id"), F.sha2(whole, 256).alias("definition"))


def _followed(spark: SparkSession, folder: str) -> tuple[int | None, DataFrame]:
    """The archive's revision (None where nothing is archived yet) and the definitions it follows."""
    path = f"{folder}/definitions"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(hadoop_path):
        return None, spark.createDataFrame([], DEFINITION_SCHEMA)
    stored = spark.read.schema(DEFINITION_SCHEMA).parquet(path)
    revision = stored.agg(F.max("revision")).first()[0]
    return revision, stored.where(F.col("revision") == F.lit(revision))


def _follow(rows: DataFrame, folder: str, revision: int) -> None:
    # One file, so that it appears at once.
    rows.select("frame_id", "definition", "since").coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/definitions/revision={revision}")


def _write(frames: DataFrame, dictionary: Dictionary, folder: str, revision: int, batch_id: int) -> None:
    values = decode.signal_values(frames, dictionary).withColumn("date", utc_date("timestamp"))
    write_batch(values.select(*SIGNAL_ARCHIVE_COLUMNS), f"{folder}/archive/revision={revision}", batch_id,
                ["date", "message_name"])


def start_signal_archive(frames: DataFrame, dictionary: Dictionary, folder: str, processing_time: str | None = None):
    """Decode each micro-batch against the broadcast dictionary into an archive of dates and messages.

    After a correction, start the stream again with the dictionary that the archive now follows.
    """
    revision, _ = _followed(frames.sparkSession, folder)
    if revision is None:
        revision = 0
        _follow(definitions(dictionary).withColumn("since", F.lit(0)), folder, revision)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write(batch, dictionary, folder, revision, batch_id)

    return start_batches(frames, handle, f"{folder}/_checkpoint", processing_time=processing_time)


def correct_signal_archive(frames: DataFrame, dictionary: Dictionary, folder: str) -> int:
    """Make the archive of ``frames`` follow ``dictionary``; returns how many messages changed.

    ``frames`` are those that the stream has archived, which must not run meanwhile. Messages
    that are new, defined differently or no longer defined lose their old values, whatever
    name these stand under. If no definition changed, nothing is written.
    """
    spark = frames.sparkSession
    revision, followed = _followed(spark, folder)
    following = 0 if revision is None else revision + 1
    before = followed.select("frame_id", F.col("definition").alias("old"), "since")
    changed = ~F.col("definition").eqNullSafe(F.col("old"))
    compared = definitions(dictionary).join(before, "frame_id", "full").select(
        "frame_id", "definition", changed.alias("changed"),
        F.when(changed, F.lit(following)).otherwise(F.col("since")).cast("bigint").alias("since")).persist()
    try:
        n_changed = compared.where("changed").count()
        if n_changed:
            keys = guarded_broadcast(compared.where("changed").select(F.col("frame_id").alias("_changed")), n_changed)
            touched = frames.join(keys, lookup_key("can_id") == F.col("_changed"), "left_semi")
            _write(touched, dictionary, folder, following, CORRECTION_BATCH)
            _follow(compared, folder, following)
        return n_changed
    finally:
        compared.unpersist()


def read_signal_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's values as the definitions that it follows give them."""
    revision, followed = _followed(spark, folder)
    stored = read_batches(spark, f"{folder}/archive", SIGNAL_ARCHIVE_SCHEMA, [*SIGNAL_ARCHIVE_COLUMNS, "revision"])
    stored = stored.where(F.col("revision") <= F.lit(revision))
    if revision:
        replaced = followed.where("since > 0").select(F.col("frame_id").alias("_key"), "since")
        stored = stored.withColumn("_key", lookup_key("can_id")).join(
            guarded_broadcast(replaced, replaced.count()), "_key", "left").where("since IS NULL OR revision >= since")
    return stored.select(*SIGNAL_ARCHIVE_COLUMNS)


def _archived(spark: SparkSession, root: str, job: str) -> str:
    folder = run_folder(spark, job)
    dictionary = fold_dictionary(read_table(spark, root, "can_messages"), read_table(spark, root, "can_signals"))
    run_to_end(start_signal_archive(stream_table(spark, root, "can_frames"), dictionary, folder))
    return folder


def signal_archive_stream(spark: SparkSession, root: str) -> DataFrame:
    """Archive the signals of ``can_frames``, read as a stream."""
    return read_signal_archive(spark, _archived(spark, root, "signal_archive_stream"))


def signal_archive_redecode(spark: SparkSession, root: str) -> DataFrame:
    """Archive the signals of ``can_frames``, then correct the archive when the files in ``dbc_lines`` update the dictionary."""
    folder = _archived(spark, root, "signal_archive_redecode")
    _, dictionary = layered_dictionary(spark, root)
    correct_signal_archive(read_table(spark, root, "can_frames"), dictionary, folder)
    return read_signal_archive(spark, folder)


# ---- reference SQL (DuckDB) ----

SIGNAL_ARCHIVE_REDECODE_SQL = f"WITH {LAYERED_TABLES_SQL} {SIGNAL_ARCHIVE_SQL}"
