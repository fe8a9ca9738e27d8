from pyspark.sql import functions as F

from evfleet.plans.fleet import DEDUPLICATE_POSITIONS_SQL, compact_position_archive
from evfleet.sources.tables import read_archive, read_table
from tests.compare import assert_matches_sql, assert_same_rows, rows_of


def test_compaction_replaces_archive_after_full_copy(spark, sf, tmp_path):
    archive = str(tmp_path / "bus_positions")
    original = read_table(spark, sf, "bus_positions")
    original.write.parquet(archive)
    kept = compact_position_archive(spark, archive)
    assert_matches_sql(spark.read.parquet(archive), sf, ["bus_positions"], DEDUPLICATE_POSITIONS_SQL)
    # The previous archive is kept aside, whole.
    assert_same_rows(rows_of(spark.read.parquet(kept)), rows_of(original))


def test_compaction_is_stable(spark, sf, tmp_path):
    archive = str(tmp_path / "bus_positions")
    read_table(spark, sf, "bus_positions").write.parquet(archive)
    compact_position_archive(spark, archive)
    once = rows_of(spark.read.parquet(archive))
    compact_position_archive(spark, archive)
    assert_same_rows(rows_of(spark.read.parquet(archive)), once)


def test_read_archive_both_layouts(spark, sf, tmp_path):
    rows = read_table(spark, sf, "fatigue_readings").where(F.col("bus_id").isNotNull())
    rows.write.partitionBy("bus_id").parquet(str(tmp_path / "a" / "topic=driver_fatigue_detection"))
    rows.write.parquet(str(tmp_path / "b" / "topic=driver_fatigue_detection" / "batch_id=0"), partitionBy="bus_id")
    schema = "seq bigint, topic string, status int, timestamp timestamp, bus_id string, batch_id bigint"
    a = read_archive(spark, str(tmp_path / "a"), "driver_fatigue_detection")
    b = read_archive(spark, str(tmp_path / "b"), "driver_fatigue_detection", schema)
    assert set(a.columns) == set(b.columns) == {"seq", "topic", "status", "timestamp", "bus_id"}
    assert_same_rows(rows_of(a.select(*sorted(a.columns))), rows_of(b.select(*sorted(b.columns))))
