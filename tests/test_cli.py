"""Tests for the command-line interface."""

from datetime import date

import pytest

from tests.support.compare import assert_rows_equal
from tickertone import cli
from tickertone.plans import store


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0
    assert "--save" in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    parser = cli.build_parser()
    path_args = "--messages m --downloads d --catalogue c"
    options = parser.parse_args(
        f"price-history {path_args} --tickers A b --end 2016-01-31".split()
    )
    assert options.tickers == ["A", "b"]
    assert (options.start, options.end) == (date(2015, 6, 1), date(2016, 1, 31))

    assert parser.parse_args(
        "growth --downloads d --horizons 2 30".split()
    ).horizons == [2, 30]

    path_args = "--messages m --user-messages u --catalogue c"
    options = parser.parse_args(
        f"check-lists {path_args} --lists users=a=b.txt".split()
    )
    assert options.lists == {"users": "a=b.txt"}


def test_query_result_is_saved_and_printed(spark, sample_data, tmp_path, capsys):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "query",
            "--name",
            "ticker_profile",
            "--data",
            sample_data,
            "--save",
            output_path,
        ]
    )
    assert "is_empty" in capsys.readouterr().out
    assert_rows_equal(
        spark.read.parquet(output_path), store.ticker_profile(spark, sample_data)
    )


def test_unknown_query_is_rejected(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--name", "nope", "--data", "folder"])
    assert "price_history" in capsys.readouterr().err
