"""Operational tests for the operators: CLI usage, saved models and failure handling."""

import gzip
import subprocess
import sys
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tripflow.llm.cli import REPORTS, main
from tripflow.llm.quality_classifier import fit_quality_model, score_quality
from tripflow.llm.quality_rules import apply_rules, fit_anomaly_rule, rule_statistics
from tripflow.llm.saved_models import load_model, save_model
from tripflow.llm.toxicity import fit_severity_model, score_severity


def test_cli_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert len(REPORTS) == 9 and all(name in help_text for name in REPORTS)


def test_cli_writes_report_as_parquet(spark, corpus, tmp_path):
    main(
        [
            "personal-data-spans",
            "--source",
            corpus.folder,
            "--target",
            str(tmp_path / "spans"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "spans")).count()
        == corpus.documents().count()
    )


def test_cli_fails_on_corrupt_archive(spark, tmp_path):
    # Synthetic corruption: the record body is shorter than its Content-Length.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")
    )
    with pytest.raises(SystemExit, match="1 archives were damaged"):
        main(
            [
                "normalise-warc",
                "--source",
                str(tmp_path),
                "--target",
                str(tmp_path / "_indexed"),
            ]
        )


@pytest.mark.parametrize(
    "fit, apply",
    [
        (fit_quality_model, score_quality),
        (fit_anomaly_rule, apply_rules),
        (fit_severity_model, score_severity),
    ],
)
def test_reloaded_model_scores_match_fitted_model(spark, corpus, tmp_path, fit, apply):
    df = (
        rule_statistics(corpus.documents())
        if fit is fit_anomaly_rule
        else corpus.documents()
    )
    model = fit(df, corpus.labels())
    path = str(tmp_path / "model.json")
    save_model(spark, model, path)
    assert_same_rows(apply(df, load_model(spark, path)), apply(df, model))
    with pytest.raises(FileExistsError):
        save_model(spark, model, path)
