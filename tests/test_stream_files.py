"""Files that arrive line by line: late lines, files still open, and a closing that fails half-way."""

from datetime import datetime, timezone

import pytest

from ferrule.session import scratch_path
from ferrule.sources.feeds import FEEDS
from ferrule.streaming import files

RUN_TS = datetime(2024, 3, 20, 12, 0, tzinfo=timezone.utc)
SCHEMA = "file_name string, line_no long, " + ", ".join(f"{c} string" for c in FEEDS["feed_sales"].columns)


def line(file, no, amount="1"):
    """A made-up sales line."""
    return (file, no, f"{file}{no}", "2024-01-10", "C1", "n", "P1", "p", "W1", "1", "1", amount)


@pytest.fixture
def arrive(spark):
    """Streams one micro-batch of lines; returns the folder of results."""
    work = scratch_path(spark, "test-stream-files")

    def run(*lines):
        spark.createDataFrame(list(lines), SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/source")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{work}/source")
        files.start_sales_ingest(stream, f"{work}/out", f"{work}/checkpoint").awaitTermination()
        return f"{work}/out"

    return run


def loaded(spark, out, name="raw_sales"):
    return sorted(r["doc_id"] for r in files.read_closed(spark, out, name).collect())


def test_open_files_wait_and_late_lines_go_to_quarantine(spark, arrive):
    arrive(line("a", 1), line("b", 1))
    out = arrive(line("b", 2), line("bad", 1, "n/a"))
    assert files.close_sales_files(spark, out, RUN_TS, idle_batches=1) == 1 and loaded(spark, out) == ["a1"]
    arrive(line("a", 2), line("c", 1))
    assert files.close_sales_files(spark, out, RUN_TS) == 3 and loaded(spark, out) == ["a1", "b1", "b2", "c1"]
    held = {(r["doc_id"], r["reason"]) for r in files.read_closed(spark, out, "quarantine").collect()}
    assert held == {("bad1", "file has a faulty line"), ("a2", "arrived after its file was closed")}
    assert files.close_sales_files(spark, out, RUN_TS) == 0
    ids = [r["raw_id"] for r in files.read_closed(spark, out, "raw_sales").collect()]
    assert len(set(ids)) == len(ids) == 4


def test_a_closing_that_fails_half_way_is_done_again(spark, arrive, monkeypatch):
    out = arrive(line("a", 1), line("b", 1))
    write = files.write_append

    def fail_at_the_end(df, path):
        if path.endswith("/closings"):
            raise OSError("lost")
        return write(df, path)

    monkeypatch.setattr(files, "write_append", fail_at_the_end)
    with pytest.raises(OSError):
        files.close_sales_files(spark, out, RUN_TS)
    monkeypatch.undo()
    assert files.close_sales_files(spark, out, RUN_TS) == 2 and loaded(spark, out) == ["a1", "b1"]
