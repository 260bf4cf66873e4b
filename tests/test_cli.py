"""The command line runs a job with the given locations and prints its report."""

from __future__ import annotations

import json

from larkspur.__main__ import main
from larkspur.sources.files import table_path


def test_cli_runs_a_job(spark, tables, workdir, capsys):
    main(["taxi-shared-trips", "--source", table_path(tables, "taxi_trips"), "--target", f"{workdir}/trips"])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["rows"] == spark.read.parquet(f"{workdir}/trips").count()


def test_cli_fx_dates_range(spark, tables, workdir, capsys):
    main(["fx-load", "--source", table_path(tables, "fx_responses"), "--target", f"{workdir}/rates",
          "--errors", f"{workdir}/errors", "--dates", "2017-01-01:2017-01-31"])
    dates = {r[0] for r in spark.read.parquet(f"{workdir}/rates").select("run_date").distinct().collect()}
    assert dates and all(d.startswith("2017-01") for d in dates)
