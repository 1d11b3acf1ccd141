"""The command-line entry prints or writes a job's result."""

from __future__ import annotations

import os

from helio.__main__ import main


def test_cli_prints_and_writes(spark, sf001, tmp_path, capsys):
    main(["overview_by_region", sf001, "--show", "3"])
    assert "total_mwh" in capsys.readouterr().out
    out = str(tmp_path / "daily")
    main(["solar_daily", sf001, "--param", "region=QSV", "--param", "start=2026-02-01", "--out", out])
    rows = spark.read.parquet(out)
    assert rows.count() > 0 and rows.filter("region <> 'QSV'").count() == 0
    assert any(name.endswith(".parquet") for name in os.listdir(out))
