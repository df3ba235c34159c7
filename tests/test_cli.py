"""The command line runs named queries and the daily jobs."""

import pytest

from starmart.__main__ import main


def test_query_command_shows_rows(spark, data_root, capsys):
    main(["query", "latest_hotel_bookings", "--source", f"{data_root}/sf0.001", "--show", "3"])
    out = capsys.readouterr().out
    assert "check_in_date" in out and "only showing top 3 rows" in out


def test_unknown_query_is_refused(spark, data_root):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--source", f"{data_root}/sf0.001"])
