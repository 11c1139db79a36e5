"""The command line finds every named job."""

from __future__ import annotations

from ledgerflow.__main__ import main, named_jobs
from ledgerflow.plans.layers import layer_table
from ledgerflow.session import run_token
from ledgerflow.sources import csv
from ledgerflow.sources.csv import write_csv
from tests.rows import LANDED_SCHEMA, landed


def test_every_job_module_function_is_listed(capsys):
    jobs = named_jobs()
    assert {"risk_summary_report", "customer_360", "stream_dedup_transactions", "silver_merge_upsert"} <= set(jobs)
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(jobs)


def test_layers_run_from_csv_to_summary(spark, tmp_path, capsys):
    rows = [landed("007", " 1 ", merchant='Shop, "Best"\nof all'), landed("8", "2", amount="n/a")]
    write_csv(spark.createDataFrame(rows, LANDED_SCHEMA), str(tmp_path / "landed"))
    prefix = f"p_{run_token()}"
    assert main(["layers", "--csv", str(tmp_path / "landed"), "--prefix", prefix]) == 0
    assert "risk_profile" in capsys.readouterr().out
    bronze = spark.table(layer_table(prefix, "bronze"))
    assert {r["transaction_id"]: r["merchant"] for r in bronze.collect()}["007"] == 'Shop, "Best"\nof all'
    questions = spark.table(layer_table(prefix, "silver") + "_profile").select("question").distinct().collect()
    assert {"rows", "duplicates", "null", "failed_cast", "padded", "unreadable"} <= {r[0] for r in questions}


def test_csv_files_hold_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    """A file is read by one task; line breaks in values keep it whole."""
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 2)
    rows = [(str(i), f"a\nb,{i}") for i in range(5)]
    write_csv(spark.createDataFrame(rows, "id string, note string").coalesce(1), str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("*.csv"))) == 3
    for read in (csv.read_csv_inferred(spark, str(tmp_path / "out")), csv.read_landed_csv(spark, str(tmp_path / "out"), "id string, note string")):
        assert sorted((str(r["id"]), r["note"]) for r in read.collect()) == rows
