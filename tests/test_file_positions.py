"""File order survives any number of files and any line number."""

from __future__ import annotations

from wardmart.operators.ranking import decode_file_position, file_index, with_file_position, with_file_rank


def test_positions_keep_files_beyond_eight_million(spark):
    numbers = [0, 1, 2**23 - 1, 2**23, 2**31, 2**40]
    files = spark.createDataFrame([(f"f{n:020d}", n) for n in numbers], "source_file string, _file_no long")
    lines = [0, 2, 2**40, 2**62]
    rows = spark.createDataFrame([(f"f{n:020d}", line) for n in numbers for line in lines], "source_file string, line_no long")
    placed = with_file_position(rows, files)
    ordered = [(r.source_file, r.line_no) for r in placed.orderBy("_file_pos").collect()]
    assert ordered == sorted((f"f{n:020d}", line) for n in numbers for line in lines)
    back = decode_file_position(placed.select("_file_pos"), files, "_file_pos")
    assert sorted((r.source_file, r.line_no) for r in back.collect()) == ordered


def test_positions_of_ordinary_files_are_longs(spark):
    for last, kind in ((2**40 - 1, "bigint"), (2**40, "decimal(38,0)")):
        places = [(name, line) for name in ("a", "b") for line in (0, 7, last)]
        rows = spark.createDataFrame(places[::-1], "source_file string, line_no long")
        files = file_index(rows)
        placed = with_file_position(rows, files)
        assert dict(placed.dtypes)["_file_pos"] == kind
        assert [(r.source_file, r.line_no) for r in placed.orderBy("_file_pos").collect()] == places
        back = decode_file_position(placed.select("_file_pos"), files, "_file_pos")
        assert sorted((r.source_file, r.line_no) for r in back.collect()) == places


def test_ranks_run_on_over_files_and_long_files(spark):
    places = sorted((name, line) for name in ("a", "b", "c") for line in (0, 1, 2**16 - 1, 2**16, 2**17 + 5, 2**40))
    rows = spark.createDataFrame(places[::-1], "source_file string, line_no long").repartition(5)
    ranked = with_file_rank(rows, "place").collect()
    assert sorted((r.place, r.source_file, r.line_no) for r in ranked) == [(i, *place) for i, place in enumerate(places)]
