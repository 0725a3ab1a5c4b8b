"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

import pytest

from roadflow.__main__ import main
from tests.conftest import data_dir


def test_runs_a_job_into_a_new_folder(spark, capsys):
    assert main(["--list"]) == 0
    assert "zone_kpis_5min" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="roadflow-cli-"), "top")
    assert main(["top_congested_zones", data_dir("sf0.001"), out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["hour_of_day", "zone", "total_congestion"]
    assert back.count() == 120
    with pytest.raises(Exception):
        main(["top_congested_zones", data_dir("sf0.001"), out])
