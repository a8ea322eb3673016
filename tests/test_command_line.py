"""Commands that take more than a folder of tables."""

from __future__ import annotations

import os

import pytest

from ontrack.__main__ import main
from ontrack.sources.tables import read_flights
from tests.archive_builder import archive_rows
from tests.test_ingest import EXPECTED_ROWS


def test_ingest_a_folder_of_archives(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for _, path, _, content in archive_rows():
        target = os.path.join(landing, path.lstrip("/"))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as file:
            file.write(content)
    assert main(["ingest", landing, "--out", out]) == 0
    loaded = spark.read.parquet(f"{out}/flights").count()
    assert loaded >= len(EXPECTED_ROWS)
    with pytest.raises(SystemExit):
        main(["ingest", landing, "--out", out])
    assert spark.read.parquet(f"{out}/flights").count() == loaded


def test_look_up_one_airport(spark, small_tables, capsys):
    code = read_flights(spark, small_tables).where("dep_delay_minutes >= 0").first().origin
    assert main(["lookup", small_tables, "carriers_by_origin", code]) == 0
    assert code in capsys.readouterr().out
