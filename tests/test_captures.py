import csv
import glob

import pytest
from evfleet.plans import dictionary as d
from tests.compare import assert_matches_sql, assert_same_rows, rows_of

CAP = ["capture_rows", "can_messages", "pgn_catalogue"]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_dictionary_queries(spark, request, which):
    root = request.getfixturevalue(which)
    tables = ["dbc_lines", "can_messages", "can_signals"]
    assert_matches_sql(d.read_signal_dictionary_query(spark, root), root, tables, d.DBC_SIGNALS_SQL)
    assert_matches_sql(d.merge_dictionaries_query(spark, root), root, tables, d.MERGE_DICTIONARIES_SQL)


def test_dbc_files_round_trip(spark, sf, tmp_path):
    """Raw .dbc files load into the same line table the parser reads."""
    from evfleet.sources.dictionary import dbc_signals, read_dbc_files
    lines = spark.read.parquet(f"{sf}/dbc_lines.parquet").orderBy("file_name", "line_no").collect()
    by_file = {}
    for r in lines:
        by_file.setdefault(r.file_name, []).append(r.line)
    for name, text in by_file.items():
        (tmp_path / name).write_text("\n".join(text), newline="")
    loaded = read_dbc_files(spark, str(tmp_path))
    got = sorted(tuple(r) for r in loaded.collect())
    assert got == sorted((r.file_name, r.line_no, r.line) for r in lines)
    assert_same_rows(rows_of(dbc_signals(loaded)), rows_of(d.read_signal_dictionary_query(spark, sf)))


def test_catalogue_file_round_trip(spark, sf, tmp_path):
    from evfleet.sources.catalogue import read_pgn_catalogue_file
    rows = spark.read.parquet(f"{sf}/pgn_catalogue.parquet").orderBy("row_no").collect()
    path = tmp_path / "pgn.csv"
    path.write_text("PGN;Comment\r\n" + "".join(f"{r.pgn};{r.comment}\r\n" for r in rows))
    got = [tuple(r) for r in read_pgn_catalogue_file(spark, str(path)).orderBy("row_no").collect()]
    assert got == [(r.row_no, r.pgn, r.comment) for r in rows]
