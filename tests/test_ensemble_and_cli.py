import numpy as np
import pytest

from faultsieve import cli
from faultsieve.operators.sampling import generate_member_seeds
from faultsieve.sources.storage import checkpoint
from tests.support import load, rows, save

SMALL_ENSEMBLE_PARAMS = {"members": 4, "trees": 2, "max_depth": 3}


@pytest.fixture
def run(spark, monkeypatch, odd_data):
    monkeypatch.setattr(cli, "open_session", lambda job: spark)
    return lambda *args: cli.main([*map(str, args), "--data", odd_data])


def test_train_logs_scores_and_writes_output_only_when_requested(
    run, tmp_path, caplog, capsys
):
    run("features", "--cache", tmp_path / "cache")
    assert "32 units, 1219 features" in capsys.readouterr().out
    run("train", "--cache", tmp_path / "cache", "--trees", 1, "-s", 7)
    assert "cross-validation MCC" in caplog.text
    assert "wrote" not in caplog.text
    run(
        "train",
        "--cache",
        tmp_path / "cache",
        "--trees",
        1,
        "-o",
        tmp_path / "submission",
    )
    assert (
        next((tmp_path / "submission").glob("part-*"))
        .read_text()
        .startswith("Id,Response\n")
    )
    assert caplog.text.count("building the block numeric") == 1


def test_train_searches_given_hyperparameter_values(run, caplog):
    run(
        "train",
        "--trees",
        1,
        "--max-depth",
        0,
        1,
        "--ratios",
        0.5,
        "--scorer",
        "brier",
        "--set",
        "weight=1+response",
    )
    assert "best ratio 0.5, with learner {'max_depth': " in caplog.text
