"""The command line lists every query and runs one to Parquet."""

from __future__ import annotations

from starmart.__main__ import available_queries, main
from tests.conftest import sf


def test_list_names_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(available_queries()) >= 80
    assert all(line.split(": ", 1)[1] for line in lines)


def test_run_writes_parquet(spark, tmp_path):
    out = str(tmp_path / "by_year")
    main(["run", "ratings_by_year", "--staging", sf("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
