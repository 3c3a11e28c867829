"""The scheduled commands, run on small made-up pages."""

from __future__ import annotations

import pytest

from civicflow.__main__ import main
from civicflow.sources import lake as L
from civicflow.sources.tables import new_work_folder
from tests.pages import FetchLog, request_object


def test_pages_go_to_the_lake_and_the_marts(spark, capsys):
    log = FetchLog()
    for month in (1, 2):
        log.run(month, month, 2020, month, [request_object(f"k{month}", f"2020-{month:02d}-05T10:00:00.000", agency="HPD")])
    runs, pages = log.frames(spark)
    folder, lake, marts = (f"{new_work_folder(spark, 'test-command')}/{n}" for n in ("in", "lake", "marts"))
    runs.write.parquet(f"{folder}/load_runs.parquet")
    pages.write.parquet(f"{folder}/request_pages.parquet")

    assert main(["backfill", "--input", folder, "--lake", lake, "--year", "2020", "--month", "1"]) == 0
    assert {r.unique_key for r in L.read_lake(spark, lake).collect()} == {"k1"}
    assert main(["backfill", "--input", folder, "--lake", lake, "--as-of", "2020-03-01"]) == 0
    assert main(["compact", "--lake", lake, "--table", "commanded_lake", "--version", "v1"]) == 0
    assert {r.unique_key for r in L.read_lake(spark, lake).collect()} == {"k1", "k2"}
    assert main(["marts", "--lake", lake, "--warehouse", marts]) == 0
    assert "response_time_mart" in capsys.readouterr().out


def test_half_a_month_is_rejected():
    with pytest.raises(ValueError):
        main(["backfill", "--input", "unused", "--lake", "unused", "--year", "2020"])
