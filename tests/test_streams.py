"""Streams over files staged one per micro-batch, with stops and restarts."""

from __future__ import annotations

import datetime as dt
import os
from shoplens.sources.tables import MESSAGE_LOG_SCHEMA, TEXT_LINES_SCHEMA
from shoplens.streaming import words
from shoplens.streaming.ingest import committed_ledger, ingested_contacts, start_contact_ingest
from shoplens.streaming.runner import (
    AppendSink,
    SnapshotSink,
    UpsertSink,
    all_batches,
    latest_by_key,
    latest_snapshot,
    run_to_end,
    start_stream,
    stream_files,
)
from shoplens.streaming.sources import LineFilesReader, line_files_stream, socket_lines

T0 = dt.datetime(2024, 3, 1, 6, 0, 0, tzinfo=dt.timezone.utc)


def _stage_lines(spark, folder, batch_no, words_in_batch, second):
    rows = [("f", batch_no * 10 + i, w, T0 + dt.timedelta(seconds=second)) for i, w in enumerate(words_in_batch)]
    spark.createDataFrame(rows, TEXT_LINES_SCHEMA).coalesce(1).write.parquet(f"{folder}/b{batch_no}")


def _feed(spark, folder):
    return stream_files(spark, f"{folder}/*", TEXT_LINES_SCHEMA, max_files_per_trigger=1)


def test_four_stream_counts_differ_as_specified(spark, scratch):
    # Batches [a, a], [b, b], [a], arriving in three different seconds.
    src = f"{scratch}/src"
    for n, (ws, sec) in enumerate([(["a", "a"], 0), (["b", "b"], 5), (["a"], 10)]):
        _stage_lines(spark, src, n, ws, sec)
    per_batch = words.interval_word_counts(_feed(spark, src), 5)
    run_to_end(start_stream(per_batch, UpsertSink(f"{scratch}/pb"), f"{scratch}/pb_ck", "update"))
    got = {(r[0].second, r[1]): r[2] for r in latest_by_key(spark, f"{scratch}/pb", ["batch_start", "word"]).collect()}
    assert got == {(0, "a"): 2, (5, "b"): 2, (10, "a"): 1}

    totals = words.running_totals(_feed(spark, src))
    run_to_end(start_stream(totals, SnapshotSink(f"{scratch}/rt"), f"{scratch}/rt_ck", "complete"))
    snapshots = spark.read.parquet(f"{scratch}/rt").collect()
    by_batch = {}
    for r in snapshots:
        by_batch.setdefault(r["batch_id"], {})[r["word"]] = r["total"]
    assert [by_batch[b] for b in sorted(by_batch)] == [{"a": 2}, {"a": 2, "b": 2}, {"a": 3, "b": 2}]


def test_a_late_line_is_numbered_by_its_arrival_time(spark, scratch):
    src = f"{scratch}/src"
    _stage_lines(spark, src, 0, ["a b"], 10)
    _stage_lines(spark, src, 1, ["a"], 0)
    run_to_end(start_stream(words.timed_words(_feed(spark, src)), AppendSink(f"{scratch}/out"), f"{scratch}/ck", "append"))
    numbered = words.number_occurrences(all_batches(spark, f"{scratch}/out"))
    assert sorted((r["word"], r["line_no"], r["running_n"]) for r in numbered.collect()) == [("a", 0, 2), ("a", 10, 1), ("b", 0, 1)]


def test_running_totals_resume_without_loss_or_duplicates(spark, scratch):
    src, work = f"{scratch}/src", f"{scratch}/work"
    _stage_lines(spark, src, 0, ["x y", "x"], 0)
    first = {r[0]: r[1] for r in words.resumable_word_totals(spark, f"{src}/*", work, "resume_case").collect()}
    assert first == {"x": 2, "y": 1}
    _stage_lines(spark, src, 1, ["y z"], 9)
    again = {r[0]: r[1] for r in words.resumable_word_totals(spark, f"{src}/*", work, "resume_case").collect()}
    assert again == {"x": 2, "y": 2, "z": 1}


def test_line_source_resumes_and_splits_lines_exactly(spark, scratch):
    src = f"{scratch}/lines"
    os.makedirs(src)
    # Made-up lines, including an empty one, tabs and multi-byte characters.
    first = ["alpha", "", "beta\tgamma", "δέλτα " * 50, "epsilon"]
    with open(f"{src}/one.txt", "w", encoding="utf-8") as fh:
        fh.write("\n".join(first) + "\n")

    def run():
        stream = line_files_stream(spark, src, split_bytes=17)
        run_to_end(start_stream(stream, AppendSink(f"{scratch}/out"), f"{scratch}/ck", "append"))

    run()
    with open(f"{src}/one.txt", "a", encoding="utf-8") as fh:
        fh.write("zeta\npartial line without end")
    with open(f"{src}/two.txt", "w", encoding="utf-8") as fh:
        fh.write("eta\n")
    run()
    got = sorted(r[0] for r in all_batches(spark, f"{scratch}/out").collect())
    assert got == sorted(first + ["zeta", "eta"])


def test_small_files_share_a_task(scratch):
    # Made-up lines in many small files.
    lines = {f"{n}.txt": [f"{n} {k} δ" for k in range(n % 4)] for n in range(60)}
    for name, rows in lines.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as fh:
            fh.writelines(f"{row}\n" for row in rows)
    size = sum(os.path.getsize(f"{scratch}/{name}") for name in lines)
    want = sorted(row for rows in lines.values() for row in rows)
    for split, tasks in ((10_000, 1), (100, -(-size // 100))):
        reader = LineFilesReader({"path": scratch, "splitBytes": str(split)})
        parts = reader.partitions(reader.initialOffset(), reader.latestOffset())
        assert len(parts) == tasks
        assert sorted(row for part in parts for (row,) in reader.read(part)) == want


def test_line_source_takes_a_folder_by_its_file_address(scratch):
    with open(f"{scratch}/one.txt", "w", encoding="utf-8") as fh:
        fh.write("alpha\nbeta\n")
    plain = LineFilesReader({"path": scratch})
    for address in (f"file:{scratch}", f"file://{scratch}"):
        reader = LineFilesReader({"path": address})
        assert reader.latestOffset() == plain.latestOffset()
        assert [row for part in reader.partitions({}, reader.latestOffset()) for row in reader.read(part)] == [("alpha",), ("beta",)]


def test_socket_source_is_declared_without_connecting(spark):
    stream = socket_lines(spark, "localhost", 9)
    assert stream.isStreaming and stream.columns == ["value"]


def test_contacts_that_arrive_out_of_offset_order_are_kept(spark, scratch):
    # Made-up contact records; the later offsets arrive first.
    rows = [("contacts", 0, o, bytearray(b"n"), bytearray(f"n{o}\tc#{o}\t0".encode()), T0) for o in (1, 2, 3, 5, 6, 7)]
    log = spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA)
    ledger = spark.createDataFrame([], "consumer_group string, topic string, partition_id int, next_offset bigint, commit_seq bigint, committed_at timestamp")
    src, work = f"{scratch}/log", f"{scratch}/work"
    for name, part in (("a", log.where("log_offset >= 5")), ("b", log.where("log_offset < 5"))):
        part.coalesce(1).write.parquet(f"{src}/{name}")
        run_to_end(start_contact_ingest(spark, stream_files(spark, f"{src}/*", MESSAGE_LOG_SCHEMA), ledger, work))
    assert sorted(r["log_offset"] for r in ingested_contacts(spark, work).collect()) == [1, 2, 3, 5, 6, 7]
    assert {r["next_offset"] for r in committed_ledger(spark, work).collect()} == {8}


def test_a_table_of_part_files_streams_like_a_single_file(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    lines.repartition(3).write.parquet(f"{scratch}/text_lines.parquet")
    whole, parts = (words.stream_batch_word_count(spark, folder) for folder in (sf001, scratch))
    assert whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()
