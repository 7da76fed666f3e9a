"""The command line lists the analyses and runs one into a new folder."""

from __future__ import annotations

import os
import uuid

import pytest

from quarry.__main__ import analyses, main, parse_params
from tests.conftest import scale_dir


def test_every_analysis_is_listed(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("city_count", "top_renters", "housing_summary", "actor_costar_pairs"):
        assert f"{name}:" in out
    assert len(analyses()) >= 60


def test_run_writes_result(spark, scratch):
    out = os.path.join(scratch, f"cli-{uuid.uuid4().hex[:8]}")
    assert main(["run", "top_renters", "--root", scale_dir("sf0.01"), "--param", "k=3",
                 "--out", out]) == 0
    assert spark.read.parquet(out).count() == 3
    with pytest.raises(Exception):
        main(["run", "top_renters", "--root", scale_dir("sf0.01"), "--out", out])


def test_params_are_typed():
    assert parse_params(["k=5", "share=0.02", "state=MA"]) == {"k": 5, "share": 0.02,
                                                              "state": "MA"}
