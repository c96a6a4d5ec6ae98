"""Contact pairs and changed ranks over several arrivals, restarts and repeated batches."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

from shoplens.sources.tables import FILE_LINES_SCHEMA, MESSAGE_LOG_SCHEMA, OFFSET_LEDGER_SCHEMA
from shoplens.streaming.contact_pairs import contact_pairs, pair_contacts
from shoplens.streaming.ingest import ingested_contacts, start_contact_ingest
from shoplens.streaming.rank_changes import follow_ranks
from shoplens.streaming.runner import run_to_end, stream_files

NOON = dt.datetime(2024, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted(map(str, df.collect()))


def _forget_last_commit(work):
    """The state of the checkpoint after a crash just before a batch was marked as done."""
    done = max((p for p in Path(f"{work}/checkpoint/commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    done.unlink()
    (done.parent / f".{done.name}.crc").unlink()


def _contacts(spark):
    """Made-up contacts of three names, sent around each other, some exactly ten minutes apart."""
    rng = random.Random(1)
    rows = []
    for offset in range(60):
        name, tag = rng.choice("abc"), rng.choice([0, 1])
        sent = NOON + dt.timedelta(minutes=rng.choice([0, 5, 10, 20, 31, 300]), microseconds=rng.choice([0, 0, 1]))
        rows.append(("contacts", offset % 2, offset, None, bytearray(f"{name}\tc#{offset}\t{tag}".encode()), sent))
    return spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA)


def test_pairs_meet_in_any_order_and_across_restarts(spark, scratch):
    log = _contacts(spark)
    rows = log.collect()
    value = lambda r: bytes(r.msg_value).decode().split("\t")
    want = sum(
        value(a)[0] == value(p)[0] and value(a)[2] == "0" and value(p)[2] == "1" and abs(a.log_time - p.log_time) <= dt.timedelta(minutes=10)
        for a in rows for p in rows
    )
    assert contact_pairs(log).count() == want > 0
    work = f"{scratch}/work"
    for k, part in enumerate(["log_offset >= 40", "log_offset < 20", "log_offset BETWEEN 20 AND 39"]):
        log.where(part).coalesce(1).write.parquet(f"{scratch}/log/{k}")
        stream = stream_files(spark, f"{scratch}/log/*", MESSAGE_LOG_SCHEMA)
        got = pair_contacts(stream, work)
    assert _rows(got) == _rows(contact_pairs(log))
    _forget_last_commit(work)
    assert _rows(pair_contacts(stream, work)) == _rows(contact_pairs(log))


def _click_files(spark, n):
    rng = random.Random(8)
    rows = []
    for k in range(n):
        rows += [(f"f{k:02}", i, f"{i} {rng.choice([1, 1, 2])} 3 4 {rng.choice([7, 7, 8, 9, 10, 11])}") for i in range(rng.randint(0, 12))]
        rows.append((f"f{k:02}", 99, "not a click"))
    return spark.createDataFrame(rows, FILE_LINES_SCHEMA)


def test_changes_do_not_depend_on_batches_or_restarts(spark, scratch):
    clicks = _click_files(spark, 9)
    clicks.write.parquet(f"{scratch}/whole/all")
    want = _rows(follow_ranks(stream_files(spark, f"{scratch}/whole/*", FILE_LINES_SCHEMA), f"{scratch}/at-once"))
    work = f"{scratch}/work"
    for k, part in enumerate(["file_name < 'f03'", "file_name = 'f03'", "file_name > 'f03'"]):
        clicks.where(part).coalesce(1).write.parquet(f"{scratch}/parts/{k}")
        stream = stream_files(spark, f"{scratch}/parts/*", FILE_LINES_SCHEMA)
        got = follow_ranks(stream, work)
    assert _rows(got) == want
    _forget_last_commit(work)
    assert _rows(follow_ranks(stream, work)) == want


def test_half_written_starts_are_not_taken_for_saved_ones(spark, scratch):
    # Made-up records; the consumer had read up to offset 4 when it crashed while saving its starts.
    rows = [("contacts", 0, o, None, bytearray(f"n{o}\t5{o}\t1".encode()), NOON) for o in range(6)]
    spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA).write.parquet(f"{scratch}/log/a")
    ledger = spark.createDataFrame([("ingest-main", "contacts", 0, 4, 1, NOON)], OFFSET_LEDGER_SCHEMA)
    (Path(scratch) / "work/starts/_temporary/0").mkdir(parents=True)
    stream = stream_files(spark, f"{scratch}/log/*", MESSAGE_LOG_SCHEMA)
    run_to_end(start_contact_ingest(spark, stream, ledger, f"{scratch}/work"))
    assert sorted(r.log_offset for r in ingested_contacts(spark, f"{scratch}/work").collect()) == [4, 5]
