"""Streams end with the batch result, whatever the order of arrival and however they are stopped."""

from __future__ import annotations

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from basinrank import Settings
from basinrank.definitions import sql_definitions
from basinrank.plans import tails
from basinrank.session import STATE_STORE_KEY
from basinrank.settings import PriceRules
from basinrank.sources import buckets, files
from basinrank.sources.merging import MergeRule
from basinrank.sources.readers import read_csv
from basinrank.sources.tables import SITES
from basinrank.sources.versioned import VersionedTable
from basinrank.streaming import jobs
from tests.support import (
    FIRST_DAY,
    make_arrow_table,
    assert_same_table,
    configured,
    collect_by_key,
    make_price_series,
    connect_duckdb,
    write_inputs,
)

STREAMS = [
    (jobs.stream_profiles, "vendor_records", "live_profiles"),
    (jobs.stream_fundamentals, "vendor_records", "live_fundamentals"),
    (jobs.stream_feed_health, "vendor_records", "live_feed_health"),
    (jobs.stream_site_exposure, "sites", "live_site_exposure"),
    (jobs.stream_return_anchors, "daily_prices", "live_return_anchors"),
]


def inject_crash_at_version(
    patch: pytest.MonkeyPatch, name: str, version: int, after_saving: bool
) -> None:
    """Fail just before or just after that version is saved, and so before the stream notes the batch as done."""
    merge = VersionedTable.merge

    def merge_and_stop(table, *changes):
        due = name in table.path and table.latest_version() + 1 == version
        if after_saving or not due:
            merge(table, *changes)
        if due:
            raise RuntimeError("stopped by the test")

    patch.setattr(VersionedTable, "merge", merge_and_stop)


@pytest.mark.parametrize(("stream", "source", "table"), STREAMS)
def test_stops_replays_and_late_files_do_not_change_the_result(
    spark, awkward_dir, tmp_path, monkeypatch, stream, source, table
):
    monkeypatch.setattr(buckets, "MAX_PARTS", 2)
    rows = pq.read_table(f"{awkward_dir}/{source}.parquet")
    landing = tmp_path / "in" / f"{source}.parquet"
    landing.mkdir(parents=True)

    def land(part):
        pq.write_table(
            rows.take(list(range(part, rows.num_rows, 3))), landing / f"{part}.parquet"
        )

    def run():
        return stream(
            spark,
            [tmp_path / "in", awkward_dir],
            tmp_path / "out",
            settings=Settings(files_per_batch=1),
        )

    land(0)
    land(1)
    for version, after_saving in ((1, False), (2, True)):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            inject_crash_at_version(patch, table, version, after_saving)
            run()
    land(2)
    os.utime(landing / "2.parquet", (1e9, 1e9))

    assert_same_table(
        run(),
        connect_duckdb(awkward_dir)
        .sql(sql_definitions()[stream.__name__])
        .to_arrow_table(),
    )
    assert (
        VersionedTable(
            spark, str(tmp_path / "out" / f"{table}.versions")
        ).latest_version()
        == 3
    )


def test_a_symbol_loses_its_anchor_when_a_restatement_undoes_its_only_return(
    spark, tmp_path
):
    landing = tmp_path / "daily_prices.parquet"
    next_day = Settings(prices=PriceRules(horizon_rows=1))
    landing.mkdir()

    def after_landing(name, rows):
        pq.write_table(make_arrow_table("daily_prices", rows), landing / name)
        anchors = jobs.stream_return_anchors(
            spark, tmp_path, tmp_path, settings=next_day
        )
        return collect_by_key(anchors, "ret_fwd_12m", key="vendor_symbol")

    assert after_landing(
        "first", [*make_price_series("A", [2, 3]), *make_price_series("B", [1, 4])]
    ) == {"A": 0.5, "B": 3}
    assert after_landing("second", make_price_series("A", [None], fetch=2)) == {"B": 3}


def test_sites_can_land_as_csv(spark, tmp_path):
    (tmp_path / "sites.csv").write_text(
        "seq,symbol,site_id,country,region,lat,lon,weight\n1,A,1,US,,,,3\n2,A,2,,,,,\n"
    )
    assert collect_by_key(
        jobs.stream_site_exposure(spark, tmp_path), "n_sites", "total_weight"
    ) == {"A": (2, 4.0)}


def test_a_landed_csv_file_is_split_and_parsed_as_in_a_batch_job_and_counts_once(
    spark, tmp_path
):
    landing = tmp_path / "sites.csv"
    parsed = tmp_path / "live_site_exposure.versions/_intake/rows"
    landing.mkdir()
    # Made-up untidy files: own headers, a stray quote, line breaks in values and blank lines.
    untidy = "".join(f'2,A,{n}" pipe,"U\nS"\r\n\n' for n in range(30))
    (landing / "week [1].csv").write_text(
        "Weight,Symbol,site_id,country\n" + untidy, newline=""
    )
    (landing / "week 2.csv").write_text("remark,symbol,weight\nsold,B,5\n")
    rename = files.rename

    def move_one_part(*arguments):
        if any(parsed.glob("*.parquet")):
            raise RuntimeError("stopped by the test")
        rename(*arguments)

    # With the second limit, a task that took a file whole would fail.
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "256",
            "spark.sql.sources.binaryFile.maxLength": "1",
        },
    ):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(files, "rename", move_one_part)
            jobs.stream_site_exposure(spark, tmp_path, tmp_path)
    owners = jobs.stream_site_exposure(spark, tmp_path, tmp_path)
    assert collect_by_key(owners, "n_sites", "total_weight") == {
        "A": (30, 60),
        "B": (1, 5),
    }
    assert_same_table(
        spark.read.parquet(str(parsed)), read_csv(spark, [str(landing)], SITES)
    )


def test_csv_records_without_numbers_count_in_the_order_that_they_land_in(
    spark, tmp_path
):
    (tmp_path / "vendor_records.csv").mkdir()
    for name, ratios in (("b.csv", [1, 2, 3]), ("a.csv", [7])):
        # Made-up vendor answers.
        answers = "".join(
            f'A,info,"{{""priceToBook"": {ratio}}}"\n' for ratio in ratios
        )
        (tmp_path / "vendor_records.csv" / name).write_text(
            "symbol,feed,payload\n" + answers
        )
        assert collect_by_key(
            jobs.stream_fundamentals(spark, tmp_path, tmp_path), "pb"
        ) == {"A": ratios[-1]}


def test_a_table_that_was_fed_from_other_files_refuses_csv(spark, tmp_path):
    (tmp_path / "sites.csv").write_text("symbol\nA\n")
    for _ in range(2):
        VersionedTable(spark, str(tmp_path / "live_site_exposure.versions")).replace(
            spark.range(1)
        )
    with pytest.raises(RuntimeError, match="must be rebuilt"):
        jobs.stream_site_exposure(spark, tmp_path, tmp_path)


@pytest.mark.parametrize(
    ("kind", "write"), [("parquet", pq.write_table), ("csv", pyarrow.csv.write_csv)]
)
def test_a_polling_stream_takes_new_files_until_it_is_stopped(
    spark, tmp_path, kind, write
):
    landing = tmp_path / f"sites.{kind}"
    table = VersionedTable(spark, str(tmp_path / "live_site_exposure.versions"))
    landing.mkdir()
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            jobs.stream_site_exposure,
            spark,
            tmp_path,
            tmp_path,
            poll_interval="1 second",
        )
        try:
            for version in (1, 2):
                write(
                    make_arrow_table("sites", [{"symbol": "A"}]), tmp_path / "arriving"
                )
                (tmp_path / "arriving").rename(landing / f"{version}.{kind}")
                deadline = time.monotonic() + 180
                while table.latest_version() < version:
                    assert time.monotonic() < deadline and not running.done()
                    time.sleep(0.2)
            for stream in spark.streams.active:
                stream.processAllAvailable()
        finally:
            for stream in spark.streams.active:
                stream.stop()
    assert collect_by_key(running.result(), "n_sites") == {"A": 2}


def test_a_table_that_is_ahead_of_its_stream_is_an_error(spark, tmp_path):
    (tmp_path / "sites.json").write_text('{"seq": 1, "symbol": "A"}')
    table = VersionedTable(spark, str(tmp_path / "live_site_exposure.versions"))
    for _ in range(3):
        table.replace(spark.range(1))
    with pytest.raises(StreamingQueryException, match="does not fit"):
        jobs.stream_site_exposure(spark, tmp_path, tmp_path)


def write_price_file(folder, name: str, rows: list[dict]) -> None:
    (folder / "daily_prices.parquet").mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table("daily_prices", rows), folder / "daily_prices.parquet" / name
    )


def test_a_batch_reads_only_the_buckets_that_it_touches(spark, tmp_path, monkeypatch):
    write_price_file(
        tmp_path,
        "all",
        [
            row
            for number in range(40)
            for row in make_price_series(f"S{number}", [1, 2])
        ],
    )
    jobs.stream_return_anchors(spark, tmp_path, tmp_path)
    assert len(list(tmp_path.glob("live_closes.versions/*/*/bucket=*"))) > 20

    opened, read = set(), buckets.BucketedTable.read

    def read_and_note(table, *arguments):
        rows = read(table, *arguments)
        opened.update(path.split("/")[-2] for path in rows.inputFiles())
        return rows

    monkeypatch.setattr(buckets.BucketedTable, "read", read_and_note)
    monkeypatch.setattr(buckets, "MAX_PARTS", 2)
    write_price_file(tmp_path, "one", make_price_series("S7", [3], fetch=2))
    jobs.stream_return_anchors(spark, tmp_path, tmp_path)
    (rewritten,) = tmp_path.glob("live_closes.versions/*1-added/*/bucket=*")
    assert opened == {rewritten.name} and rewritten.parent.name == "is_whole=true"


def test_a_new_day_for_every_symbol_reads_no_history_even_under_a_new_as_of_date(
    spark, tmp_path, monkeypatch
):
    def anchors_as_of(days: int):
        settings = Settings(
            as_of=FIRST_DAY + timedelta(days), prices=PriceRules(horizon_rows=5)
        )
        anchors = jobs.stream_return_anchors(
            spark, tmp_path, tmp_path, settings=settings
        )
        return collect_by_key(anchors, "ret_fwd_12m", key="vendor_symbol")

    series = {
        "RISING": range(1, 101),
        "SUSPENDED": [1] * 5 + [3] + [None] * 94,
        "EARLY": [2] * 100 + [5, 9],
    }
    write_price_file(
        tmp_path,
        "history",
        [
            row
            for symbol, closes in series.items()
            for row in make_price_series(symbol, closes)
        ],
    )
    assert anchors_as_of(99) == {"RISING": 100 / 95 - 1, "SUSPENDED": 2, "EARLY": 0}
    monkeypatch.setattr(
        buckets.BucketedTable, "read", lambda *_: pytest.fail("The history was read")
    )
    new_day = {"RISING": 192, "SUSPENDED": None, "EARLY": 4, "NEW": 1}
    day = FIRST_DAY + timedelta(100)
    write_price_file(
        tmp_path,
        "day",
        [
            make_price_series(symbol, [close], day, 2)[0]
            for symbol, close in new_day.items()
        ],
    )
    assert anchors_as_of(100) == {"RISING": 1, "SUSPENDED": 2, "EARLY": 1}
    assert anchors_as_of(101)["EARLY"] == 3.5
    saved = (
        VersionedTable(spark, str(tmp_path / "live_tails.versions")).read().collect()
    )
    assert max(len(row["tail"]) for row in saved) == 5 + tails.SPARE_DAYS


def test_short_tails_give_the_anchors_of_all_closes_after_every_random_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tails, "SPARE_DAYS", 1)
    chance, landed = random.Random(0), []
    for batch, (count, days) in enumerate(
        [(3000, 15), (600, 15), (600, 17), (600, 17)]
    ):
        as_of = FIRST_DAY + timedelta(days)
        rows = [
            make_price_series(
                f"S{chance.randrange(300)}", [chance.choice([None, None, 0, 2, 3])]
            )[0]
            | {"trade_date": FIRST_DAY + timedelta(chance.randrange(20))}
            | {"fetched_at": datetime.fromtimestamp(chance.uniform(1e9, 2e9), UTC)}
            for _ in range(count)
        ]
        write_price_file(tmp_path, str(batch), rows)
        landed, series, expected = landed + rows, {}, {}
        for row in sorted(
            landed, key=lambda row: (row["trade_date"], row["fetched_at"])
        ):
            if row["trade_date"] <= as_of:
                series.setdefault(row["vendor_symbol"], {})[row["trade_date"]] = row[
                    "adj_close"
                ]
        for symbol, closes in series.items():
            for (start, first), (end, last) in zip(
                closes.items(), list(closes.items())[2:]
            ):
                expected |= (
                    {symbol: (start, end, last / first - 1)}
                    if first and last is not None
                    else {}
                )
        settings = Settings(as_of=as_of, prices=PriceRules(horizon_rows=2))
        anchors = jobs.stream_return_anchors(
            spark, tmp_path, tmp_path, settings=settings
        )
        assert (
            collect_by_key(
                anchors, "trade_date", "end_date", "ret_fwd_12m", key="vendor_symbol"
            )
            == expected
        )


def test_a_batch_writes_only_its_own_keys(spark, tmp_path):
    # A made-up vendor answer.
    answer = {"symbol": "S7", "feed": "info", "payload": '{"priceToBook": 2}'}
    write_inputs(
        tmp_path,
        vendor_records=[answer],
        fundamentals=[{"symbol": f"S{n}", "pb": 1} for n in range(500)],
    )
    ratios = collect_by_key(jobs.stream_fundamentals(spark, tmp_path, tmp_path), "pb")
    assert ratios == {f"S{n}": 1 for n in range(500)} | {"S7": 2}
    (written,) = tmp_path.glob("live_fundamentals.versions/00000001*")
    assert pq.read_table(written)["symbol"].to_pylist() == ["S7"]


@pytest.mark.parametrize(
    "stream", [jobs.stream_profiles, jobs.stream_fundamentals, jobs.stream_feed_health]
)
def test_a_batch_reads_no_saved_row(spark, awkward_dir, tmp_path, monkeypatch, stream):
    read = VersionedTable.read

    def read_when_idle(table):
        assert not spark.streams.active
        return read(table)

    monkeypatch.setattr(VersionedTable, "read", read_when_idle)
    assert not stream(spark, awkward_dir, tmp_path).isEmpty()


@pytest.mark.parametrize(
    ("rule", "reduce"),
    [
        (MergeRule("lowest", "n"), min),
        (MergeRule("highest", "n"), max),
        (MergeRule("sum"), sum),
    ],
)
def test_any_reader_applies_the_merge_rule_before_and_after_compaction(
    spark, tmp_path, rule, reduce
):
    def frame(rows):
        return spark.createDataFrame(
            pyarrow.table(list(zip(*rows)), ["symbol", "n"])
        ).coalesce(1)

    chance = random.Random(1)
    table = VersionedTable(spark, str(tmp_path))
    met = {f"S{number}": [chance.randrange(100)] for number in range(3000)}
    table.replace(frame((symbol, n) for symbol, (n,) in met.items()))
    table.merge(frame([("S1", 50)]), ["symbol"])
    met["S1"] = [50]
    for _ in range(6):
        changes = [
            (f"S{chance.randrange(-3, 4)}", chance.randrange(100)) for _ in range(8)
        ]
        table.merge(frame(changes), ["symbol"], rule)
        table.compact()
        for symbol, n in changes:
            met.setdefault(symbol, []).append(n)
        assert collect_by_key(VersionedTable(spark, str(tmp_path)).read(), "n") == {
            key: reduce(ns) for key, ns in met.items()
        }
    assert table.latest_version() == 7 and 1 < len(table.current_folders()) < 7


def test_another_as_of_date_moves_the_anchors_without_new_rows(spark, tmp_path):
    def anchors_as_of(days: int):
        settings = Settings(
            as_of=FIRST_DAY + timedelta(days), prices=PriceRules(horizon_rows=1)
        )
        anchors = jobs.stream_return_anchors(
            spark, tmp_path, tmp_path, settings=settings
        )
        return collect_by_key(anchors, "ret_fwd_12m", key="vendor_symbol")

    write_price_file(tmp_path, "first", make_price_series("A", [1, 2, 6]))
    assert [anchors_as_of(days) for days in (1, 2, 0)] == [{"A": 1}, {"A": 2}, {}]
    write_price_file(tmp_path, "second", make_price_series("B", [1, 5]))
    assert anchors_as_of(2) == {"A": 2, "B": 4}


def test_a_run_keeps_its_state_on_disk_and_expires_only_its_own_versions(
    spark, tmp_path
):
    landing = tmp_path / "sites.json"
    saved = tmp_path / "live_site_exposure.versions"
    landing.mkdir()
    plain_session = spark.newSession()
    plain_session.conf.unset(STATE_STORE_KEY)
    for numbers in (range(1), range(1, 7)):
        for number in numbers:
            (landing / f"{number}.json").write_text('{"seq": 1, "symbol": "A"}')
        owners = jobs.stream_site_exposure(
            plain_session, tmp_path, tmp_path, settings=Settings(files_per_batch=1)
        )
    assert collect_by_key(owners, "n_sites") == {"A": 7}
    left = {path.name for path in saved.glob("0*")}
    assert left >= {"00000000-whole", "00000001-changed"} and not left & {
        "00000002-changed",
        "00000003-changed",
    }
    assert (
        "RocksDB" in (saved / "_stream/offsets/0").read_text()
        and plain_session.conf.get(STATE_STORE_KEY, None) is None
    )
