"""CSV sources and streaming ingestion on small hand-written files."""

import os
import tempfile

import pytest

from fitspark.sources.csv import read_csv_checked, read_csv_folder, read_csv_inferred
from fitspark.sources.tables import read_input
from fitspark.streaming import ingest_available, read_ingested

SCHEMA = "id BIGINT, name STRING, score DOUBLE"


def _folder():
    return tempfile.mkdtemp(prefix="fitspark-test-")


def _write(path, text):
    with open(path, "w", newline="") as f:
        f.write(text)


def test_folder_of_files_with_headers(spark):
    folder = _folder()
    _write(os.path.join(folder, "a.csv"), "id,name,score\r\n1, Ann,2.5\r\n2,,3.0\r\n")
    _write(os.path.join(folder, "b.csv"), "id,name,score\n3,bob ,\n4,\"x, y\",1")  # no final newline
    _write(os.path.join(folder, "notes.txt"), "not,a,table\n")
    df = read_csv_folder(spark, folder, SCHEMA)
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, " Ann", 2.5), (2, None, 3.0), (3, "bob ", None), (4, "x, y", 1.0)]


def test_inferred_types(spark):
    folder = _folder()
    path = os.path.join(folder, "t.csv")
    _write(path, "country,rebill_period,seconds\r\n GB,1,300\r\nUS,6,\r\n")
    df = read_csv_inferred(spark, path)
    assert dict(df.dtypes) == {"country": "string", "rebill_period": "int", "seconds": "int"}
    assert sorted(tuple(r) for r in df.collect()) == [(" GB", 1, 300), ("US", 6, None)]


def test_checked_load_sets_malformed_lines_aside(spark):
    folder = _folder()
    # Malformed lines made up for the test: a letter in a number, a missing field, an extra field.
    _write(os.path.join(folder, "a.csv"), "id,name,score\n1,a,1.5\n2,b,x9\n3,c\n4,d,2.0,7\n5,,\n")
    valid, bad = read_csv_checked(spark, folder, SCHEMA, quarantine_path=os.path.join(folder + "_q"))
    # Lines stay where they are read, even if they are few files' and many.
    assert "strategy=broadcast" in valid._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(tuple(r) for r in valid.collect()) == [(1, "a", 1.5), (5, None, None)]
    lines = sorted(r.line for r in bad.collect())
    assert lines == ["2,b,x9", "3,c", "4,d,2.0,7"]
    assert all(r.file.endswith("a.csv") for r in bad.collect())
    assert spark.read.parquet(folder + "_q").count() == 3


def test_stream_ingest_is_exactly_once_across_restarts(spark):
    base = _folder()
    landing = os.path.join(base, "landing")
    table, checkpoint = os.path.join(base, "table"), os.path.join(base, "cp")
    os.makedirs(os.path.join(landing, "b1"))
    _write(os.path.join(landing, "b1", "p1.csv"), "id,name,score\n1,a,1\n1,a,1\n")
    ingest_available(spark, os.path.join(landing, "*"), SCHEMA, table, checkpoint)
    os.makedirs(os.path.join(landing, "b2"))
    _write(os.path.join(landing, "b2", "p2.csv"), "id,name,score\r\n0,old,5\r\n")
    ingest_available(spark, os.path.join(landing, "*"), SCHEMA, table, checkpoint)
    ingest_available(spark, os.path.join(landing, "*"), SCHEMA, table, checkpoint)
    rows = sorted(tuple(r) for r in read_ingested(spark, table, SCHEMA).collect())
    assert rows == [(0, "old", 5.0), (1, "a", 1.0), (1, "a", 1.0)]


def test_stream_ingest_stopped_midway_resumes_without_loss(spark):
    import time

    from fitspark.streaming import start_ingest

    base = _folder()
    landing = os.path.join(base, "landing")
    table, checkpoint = os.path.join(base, "table"), os.path.join(base, "cp")
    for i in range(4):
        os.makedirs(os.path.join(landing, f"b{i}"))
        _write(os.path.join(landing, f"b{i}", "p.csv"), f"id,name,score\n{i},n{i},{i}\n{i},n{i},{i}\n")
    query = start_ingest(
        spark, os.path.join(landing, "*"), SCHEMA, table, checkpoint,
        available_now=False, processing_time="200 milliseconds", max_files_per_trigger=1,
    )
    deadline = time.time() + 60
    while (query.lastProgress is None or query.lastProgress["batchId"] < 1) and time.time() < deadline:
        time.sleep(0.1)
    query.stop()
    ingest_available(spark, os.path.join(landing, "*"), SCHEMA, table, checkpoint)
    rows = sorted(tuple(r) for r in read_ingested(spark, table, SCHEMA).collect())
    assert rows == sorted((i, f"n{i}", float(i)) for i in range(4) for _ in range(2))


def test_old_files_are_ingested_too(spark):
    base = _folder()
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    table, checkpoint = os.path.join(base, "table"), os.path.join(base, "cp")
    month = 30 * 24 * 3600
    for number, age in ((1, 0), (2, 0), (3, month)):
        path = os.path.join(landing, f"{number}.csv")
        _write(path, f"id,name,score\n{number},x,1\n")
        os.utime(path, (os.path.getmtime(path) - age,) * 2)
        ingest_available(spark, landing, SCHEMA, table, checkpoint)
    assert sorted(r.id for r in read_ingested(spark, table, SCHEMA).collect()) == [1, 2, 3]


def test_reordered_columns_are_refused(spark):
    folder = _folder()
    _write(os.path.join(folder, "a.csv"), "id,name,score\n1,2,3\n")
    _write(os.path.join(folder, "b.csv"), "score,name,id\n1,2,3\n")
    readers = (
        lambda: read_csv_folder(spark, folder, SCHEMA),
        lambda: read_input(spark, folder, "csv", SCHEMA),
    )
    for reader in readers:
        with pytest.raises(Exception, match="CSV header"):
            reader().collect()
    valid, bad = read_csv_checked(spark, folder, SCHEMA)
    assert [tuple(r) for r in valid.collect()] == [(1, "2", 3.0)]
    assert [(r.file[-5:], r.line) for r in bad.collect()] == [("b.csv", "1,2,3")]
    with pytest.raises(Exception, match="reading file .*b.csv"):
        ingest_available(spark, folder, SCHEMA, folder + "_table", folder + "_cp")


def test_malformed_numbers_fail_an_unchecked_load(spark):
    folder = _folder()
    # A malformed count made up for the test.
    _write(os.path.join(folder, "a.csv"), "id,name,score\n1,a,x9\n")
    with pytest.raises(Exception, match="[Mm]alformed"):
        read_input(spark, folder, "csv", SCHEMA).collect()
