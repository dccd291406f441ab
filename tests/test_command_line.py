"""The command line runs the warehouse job and a report."""

from __future__ import annotations

from starmart.__main__ import main
from tests.conftest import data_dir


def test_warehouse_and_report_commands(spark, capsys):
    assert main(["warehouse", "--landed", data_dir("sf0.001"), "--database", "cli_music"]) == 0
    assert spark.table("cli_music.songplays").count() > 0
    assert main(["report", "top_songs", "--landed", data_dir("sf0.001"), "--show", "3"]) == 0
    assert "song_title" in capsys.readouterr().out
