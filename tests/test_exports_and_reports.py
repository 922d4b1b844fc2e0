"""Tests for export output files and for how reports handle unknown tickers and users."""

import math
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.files import read_output_lines, unreadable_except
from tests.support.rows import (
    DAY,
    NOON,
    make_bar,
    make_daily_bars,
    element,
    make_df,
    make_message,
    make_daily_messages,
    write_data_folder,
)
from tickertone.jobs import exports, reports
from tickertone.sources.exports import publish_export, write_csv_per_ticker
from tickertone.sources.message_store import MessageStore
from tickertone.sources.tables import Tables

MONDAY = NOON.date()


@pytest.fixture(scope="module")
def paths(spark, tmp_path_factory):
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("data"),
        ticker_messages=[
            make_message("007", 2, "bearish", NOON + 2 * DAY),
            make_message("007", 1),
            make_message("007", 3, time="just now"),
            *(make_message("b.c", i, time=NOON + i * DAY) for i in range(25)),
        ],
        user_messages=[element(None, author=name) for name in ["Ann", "Ann", "bo"]],
        price_bars=[
            make_bar(ticker, MONDAY, 1.0, 2.0) for ticker in ["007", "B.C", "STRAY"]
        ],
        store_collections=[("007", "ticker"), ("b.c", "ticker"), ("cy", "user")],
    )
    return Tables(spark, data_dir).path


def write_list_file(tmp_path: Path, content: str) -> str:
    path = tmp_path / f"list{len(list(tmp_path.glob('list*')))}.txt"
    path.write_bytes(content.encode())
    return str(path)


def test_rerun_overwrites_sentiment_export(spark, paths, tmp_path):
    messages_path = paths("ticker_messages")
    exports.export_sentiment(
        spark, messages_path, write_list_file(tmp_path, "B.C"), str(tmp_path)
    )
    list_path = write_list_file(tmp_path, "007\r\n\r\n 007\nunknown\n")
    exported_df = exports.export_sentiment(
        spark, messages_path, list_path, str(tmp_path)
    )
    assert_rows_equal(
        exported_df,
        [("007", MONDAY, math.log(2)), ("007", MONDAY + 2 * DAY, -math.log(2))],
    )
    assert [
        partition_dir.name for partition_dir in tmp_path.glob("sentiment/ticker=*")
    ] == ["ticker=007"]
    assert (
        read_output_lines(tmp_path / "sentiment/ticker=007")[0]
        == "trading_day,sentiment"
    )
    empty_list_path = write_list_file(tmp_path, "")
    assert exports.export_sentiment(
        spark, messages_path, empty_list_path, str(tmp_path)
    ).isEmpty()


def test_export_writes_one_file_per_ticker_without_listing_partitions(spark, tmp_path):
    rows = [(f"t{i}", MONDAY, i) for i in range(200)]
    series_df = make_df(spark, rows, "ticker string, day date, messages bigint")
    exported_df = write_csv_per_ticker(series_df, str(tmp_path), "series", "day")
    assert_rows_equal(exported_df, rows)
    assert len(list(tmp_path.glob("series/ticker=*/*"))) == 200
    assert not any("ticker=" in file for file in exported_df.inputFiles())


def test_export_is_identical_on_mounted_and_unmounted_file_systems(spark, tmp_path):
    tickers = ["", "007", "a", "A", "a b", "a+b", "a*", "%2A", "%25", "../é=\n", "null"]
    values = [(2, 1e-9), (0, None), (1, math.inf), (-700_000, -0.1)]
    rows = [
        (ticker, MONDAY + days * DAY, value)
        for ticker in tickers
        for days, value in values
    ]
    series_df = make_df(spark, rows, "ticker string, day date, sentiment double")
    output_dir = tmp_path / "it's 100% out"
    assert_rows_equal(
        write_csv_per_ticker(series_df, f"file:{output_dir}", "mounted", "day"), rows
    )
    with patch("tickertone.sources.exports.mounted_path", return_value=None):
        assert_rows_equal(
            write_csv_per_ticker(series_df, str(output_dir), "other", "day"), rows
        )
    mounted_files, unmounted_files = (
        sorted(
            (file.parent.name, file.read_bytes())
            for file in output_dir.glob(f"{name}/*/*.csv")
        )
        for name in ("mounted", "other")
    )
    assert mounted_files == unmounted_files and len(mounted_files) == len(tickers)


def test_failed_export_preserves_previous_output(spark, tmp_path):
    def fail_write(path):
        raise OSError("disk full")

    path = publish_export(spark, str(tmp_path), "numbers", spark.range(3).write.parquet)
    with pytest.raises(OSError, match="disk full"):
        publish_export(spark, str(tmp_path), "numbers", fail_write)
    assert spark.read.parquet(path).count() == 3


def test_activity_export_writes_full_sorted_series_and_returns_filtered_dates(
    spark, paths, tmp_path
):
    activity_df = exports.export_chart_activity(
        spark,
        paths("ticker_messages"),
        write_list_file(tmp_path, "007"),
        str(tmp_path),
        MONDAY + DAY,
    )
    assert_rows_equal(
        activity_df, [("007", MONDAY + DAY, 0), ("007", MONDAY + 2 * DAY, 1)]
    )
    csv_lines = read_output_lines(tmp_path / "activity/ticker=007")
    assert csv_lines == [
        "calendar_day,messages",
        "2016-03-07,1",
        "2016-03-08,0",
        "2016-03-09,1",
    ]


def test_active_users_are_saved_in_lower_case(spark, paths, tmp_path, caplog):
    caplog.set_level("INFO", logger="tickertone")
    ranked_df = exports.export_active_users(
        spark,
        paths("user_messages"),
        paths("store_collections"),
        str(tmp_path),
        above=1,
    )
    assert_rows_equal(
        ranked_df, [("cy", 0, False, 1), ("bo", 1, False, 2), ("Ann", 2, True, 3)]
    )
    assert read_output_lines(tmp_path / "active_users") == ["ann"]
    assert "3 user collections, 1 of them active" in caplog.text


def test_user_sizes_are_written_as_report_lines(spark, paths, tmp_path, caplog):
    caplog.set_level("INFO", logger="tickertone")
    list_path = write_list_file(tmp_path, "BO\nbo\nAnn\ncy\n")
    exports.export_user_sizes(spark, paths("user_messages"), list_path, str(tmp_path))
    assert read_output_lines(tmp_path / "user_sizes") == ["User: bo, Count: 1"]
    assert "3 distinct users" in caplog.text


def test_unparseable_messages_are_quarantined_with_raw_timestamp(
    spark, paths, tmp_path
):
    exported_df = exports.export_parsed_messages(
        spark, paths("ticker_messages"), str(tmp_path)
    )
    assert exported_df.count() == 28
    quarantined_df = spark.read.parquet(
        str(tmp_path / "parsed_messages/status=quarantined")
    )
    assert_rows_equal(
        quarantined_df.select("ticker", "id", "created_at"), [("007", 3, "just now")]
    )


def test_lists_are_checked_against_corresponding_store(spark, paths, tmp_path):
    list_paths = {
        "watch": write_list_file(tmp_path, "B.C\r\nb.c\nc\ry"),
        "users": write_list_file(tmp_path, "cy"),
    }
    report_df = reports.check_lists(
        spark,
        list_paths,
        paths("ticker_messages"),
        paths("user_messages"),
        paths("store_collections"),
    )
    assert_rows_equal(
        report_df,
        [
            ("watch", "b.c", 2, 25, "stored"),
            ("watch", "c\ry", 1, 0, "unknown"),
            ("users", "cy", 1, 0, "empty"),
        ],
    )


def test_price_history_is_case_insensitive_and_reports_uncatalogued_tickers(
    spark, paths, caplog
):
    input_paths = [
        paths(name) for name in ("ticker_messages", "price_bars", "store_collections")
    ]
    report_df = reports.price_history(spark, *input_paths, tickers=["B.c", "stray"])
    assert_rows_equal(report_df.select("ticker", "bar_date"), [("b.c", MONDAY)])
    _, uncatalogued_path = caplog.messages[-1].split(
        "bars but no collection: 1, listed in "
    )
    assert_rows_equal(spark.read.text(uncatalogued_path), [("stray",)])
    assert reports.price_history(spark, *input_paths, start=MONDAY + DAY).isEmpty()


def test_merge_preview_contains_first_twenty_dates(spark, paths, tmp_path, caplog):
    merged_df = reports.price_sentiment_merge(
        spark,
        paths("ticker_messages"),
        paths("price_bars"),
        str(tmp_path),
        ["B.C", "Nope"],
    )
    assert merged_df.count() == 25
    assert "Unknown tickers: nope" in caplog.text
    dates = [
        line.split(",")[1] for line in read_output_lines(tmp_path / "merge_preview")
    ]
    assert dates == [
        "merge_date",
        *(str(MONDAY + offset * DAY) for offset in range(20)),
    ]


def test_fetch_ticker_logs_unknown_ticker(spark, paths, tmp_path, caplog):
    MessageStore(spark, str(tmp_path)).import_table(paths("ticker_messages"))
    assert reports.fetch_ticker(spark, str(tmp_path), "B.C").count() == 25
    assert reports.fetch_ticker(spark, str(tmp_path), "7").isEmpty()
    assert caplog.messages == ["Unknown ticker: 7"]


def test_price_history_reports_all_uncatalogued_tickers(spark, tmp_path, caplog):
    uncatalogued = [f"stray{i:04d}" for i in range(1000)]
    data_dir = write_data_folder(
        tmp_path, price_bars=[make_bar(ticker, MONDAY, 1, 1) for ticker in uncatalogued]
    )
    table_names = ("ticker_messages", "price_bars", "store_collections")
    reports.price_history(
        spark, *(f"{data_dir}/{name}.parquet" for name in table_names), output=data_dir
    )
    assert sorted(read_output_lines(tmp_path / "uncatalogued_tickers")) == uncatalogued
    assert "no collection: 1000," in caplog.text


def test_growth_and_smoothing_accept_ticker_and_window_size(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        ticker_messages=make_daily_messages("a", {0: "++", 5: "-"})
        + make_daily_messages("b", {0: "+", 1: "+"}),
        price_bars=make_daily_bars("a", [10, 11, 12, 13])
        + make_daily_bars("b", [1] * 4),
    )
    growth_df = reports.growth(
        spark, f"{data_dir}/price_bars.parquet", ["A"], horizons=[3]
    )
    assert_rows_equal(growth_df.dropna(), [("a", MONDAY, 3, 0.3)])
    smoothed_df = reports.smoothed_sentiment(
        spark, f"{data_dir}/ticker_messages.parquet", ["A"], [2]
    )
    assert_rows_equal(
        smoothed_df.dropna().drop("sentiment"), [("a", MONDAY + 5 * DAY, 2, 2, 1)]
    )


def test_mining_status_reads_only_files_of_selected_tickers(spark, tmp_path, caplog):
    messages = make_daily_messages("done", {0: ".", 2: "."}) + [
        make_message(f"t{i}", 1) for i in range(30)
    ]
    data_dir = write_data_folder(
        tmp_path, ticker_messages=messages, store_collections=[("new", "ticker")]
    )
    store_path = f"{data_dir}/store"
    catalogue_path = f"{data_dir}/store_collections.parquet"
    MessageStore(spark, store_path).import_table(f"{data_dir}/ticker_messages.parquet")
    with unreadable_except(
        tmp_path / "store", lambda row: row["ticker"] in ("done", "t1")
    ):
        status_df = reports.mining_status(
            spark,
            store_path,
            catalogue_path,
            data_dir,
            ["DONE", "T1"],
            MONDAY,
            MONDAY + 2 * DAY,
        )
    assert_rows_equal(status_df, [("done", 0, 1, 1, 0, 0), ("t1", 1, 1, None, None, 2)])
    assert read_output_lines(tmp_path / "mining_list") == ["t1"]
    reports.mining_status(spark, store_path, catalogue_path, data_dir, ["New", "nope"])
    assert read_output_lines(tmp_path / "mining_list") == ["new"]
    assert caplog.messages == ["Unknown tickers: nope"]


def test_fetch_user_is_case_insensitive(spark, paths, caplog):
    assert reports.fetch_user(spark, paths("user_messages"), "BO").count() == 1
    assert reports.fetch_user(spark, paths("user_messages"), "Dee").isEmpty()
    assert caplog.messages == ["Unknown user: dee"]
