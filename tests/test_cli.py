"""Test the command-line interface."""

import pytest

from matinee import cli
from matinee.sources.store import Table
from tests.support import assert_rows, write_input_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_job_accepts_options_and_writes_result(spark, tmp_path, capsys):
    data_dir = write_input_tables(
        tmp_path,
        movies=[(2, "Robot Tale", "Comedy|War")],
        ratings=[(1, 2, 5.0), (1, 3, 4.0)],
    )
    cli.main(
        [
            "user_top_rated",
            "--data",
            data_dir,
            "--out",
            f"{data_dir}/out",
            "--top-n",
            "1",
        ]
    )
    assert "Robot Tale" in capsys.readouterr().out
    assert_rows(
        Table(spark, f"{data_dir}/out/results/user_top_rated").read(),
        [(1, 1, 2, "Robot Tale", 5.0, "Comedy War")],
    )
