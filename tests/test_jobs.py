"""Tests for batch job outputs and the handling of missing input, reruns and restarts."""

import logging
from pathlib import Path

import pandas as pd
import pytest

from cartlens import cli, session
from cartlens.jobs import exports, refresh
from cartlens.jobs.churn_mart import run_churn_mart
from cartlens.jobs.exploration import run_exploration
from cartlens.jobs.ingest import run_ingest
from cartlens.jobs.statistics import run_statistics
from cartlens.operators.frames import literal_table
from cartlens.plans.raw_tables import typed
from cartlens.queries import jobs_sql, revenue, revenue_sql, statistics
from cartlens.sources.catalog import Catalog
from cartlens.sources.csv_files import write_csv
from cartlens.sources.schemas import TYPED_SCHEMAS
from cartlens.sources.storage import MissingInputError, read_table
from tests.comparison import (
    QUERIES_WITH_SQL,
    assert_matches_sql,
    assert_rows,
    collect_rows,
)
from tests.shop import Shop


def read_export(directory: Path) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, directory.glob("*.csv")))


def get_modified_times(directory: Path) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_churn_job_logs_counts_and_overwrites_mart_on_rerun(spark, tmp_path, caplog):
    target = tmp_path / "new" / "target"
    initial_shop = (
        Shop()
        .order("o1", "gone", bought=0)
        .order("o2", "here", bought=200, delivered=205)
    )
    with caplog.at_level(logging.INFO, "cartlens"):
        run_churn_mart(spark, initial_shop.save(tmp_path / "first"), target)
    assert "dedup_geolocation" in caplog.text and "churned_pct" in caplog.text
    mart = read_export(target / "customer_churn_mart")
    assert dict(zip(mart.customer_unique_id, mart.churn_flag)) == {
        "gone": "Churned",
        "here": "Active",
    }
    assert_rows(read_table(spark, target / "churn_rate"), [(2, 1, 1, 50, 50)])

    (target / "notes.txt").write_text("not the job's")
    run_churn_mart(spark, Shop().order("o3", "other").save(tmp_path / "second"), target)
    assert read_export(target / "customer_churn_mart").customer_unique_id.tolist() == [
        "other"
    ]
    assert (target / "notes.txt").exists()


@pytest.mark.parametrize("job", [run_churn_mart, run_ingest])
def test_job_fails_on_missing_input_before_writing(spark, awkward, tmp_path, job):
    source = Catalog(spark, awkward, paths={"sellers": tmp_path / "absent.csv"})
    with pytest.raises(MissingInputError, match="absent.csv"):
        job(spark, source, tmp_path / "target")
    assert not (tmp_path / "target").exists()


@pytest.mark.parametrize(
    "job",
    [
        run_exploration,
        run_statistics,
        exports.run_order_export,
        exports.run_customer_export,
    ],
)
def test_downstream_jobs_require_saved_fact_table(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="analysis_fact does not exist"):
        job(spark, tmp_path)


def test_ingest_preserves_records_and_output_is_a_valid_source(
    spark, awkward, tmp_path
):
    raw_catalog = Catalog(spark, awkward)
    for name, raw_df in raw_catalog.items():
        write_csv(raw_df, tmp_path / "csv" / f"{name}.csv")
    report_df = run_ingest(spark, tmp_path / "csv", tmp_path / "typed")
    assert report_df.count() == 52

    for name, ingested_df in Catalog(spark, tmp_path / "typed").items():
        assert ingested_df.schema == TYPED_SCHEMAS[name]
        assert_rows(
            ingested_df, collect_rows(typed(raw_catalog[name]).replace("", None))
        )
    with pytest.raises(ValueError, match="its own input"):
        run_ingest(spark, tmp_path / "typed", (tmp_path / "typed").as_uri())
    for source in ("csv", "typed"):
        trend_df = revenue.monthly_trend(spark, tmp_path / source)
        assert_matches_sql(trend_df, revenue_sql.MONTHLY_TREND, awkward)


@pytest.fixture(scope="module")
def restarted(spark, awkward, tmp_path_factory):
    """Interrupt a refresh during exploration, then restart it with a nonexistent source."""
    target = tmp_path_factory.mktemp("refresh")

    def fail_after_partial_write(spark, target):
        (target / "exploration_report").mkdir()
        # Simulate a corrupt file left behind by a killed task.
        (target / "exploration_report" / "part-0.parquet").write_text("cut off")
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "run_exploration", fail_after_partial_write)
        refresh.run_refresh(spark, awkward, target)
    fact_mtimes = get_modified_times(target / "analysis_fact")
    summary_df = refresh.run_refresh(spark, target / "no such source", target)
    return target, fact_mtimes, summary_df


def test_restarted_refresh_reuses_fact_table_and_matches_uninterrupted_run(
    restarted, awkward
):
    target, fact_mtimes, summary_df = restarted
    assert get_modified_times(target / "analysis_fact") == fact_mtimes
    assert_matches_sql(summary_df, jobs_sql.FULL_REFRESH, awkward)


def test_output_tables_match_reference_sql(spark, restarted, awkward):
    table_dirs = {path.parent for path in restarted[0].glob("*/*.parquet")}
    dirs_with_sql = [
        table_dir for table_dir in table_dirs if table_dir.name in QUERIES_WITH_SQL
    ]
    assert len(dirs_with_sql) > 30
    for table_dir in dirs_with_sql:
        assert_matches_sql(
            read_table(spark, table_dir), QUERIES_WITH_SQL[table_dir.name][1], awkward
        )


def test_statistics_report_matches_welch_and_pearson_queries(spark, restarted, awkward):
    welch = statistics.late_delivery_welch_test(spark, awkward).first()
    pearson = statistics.delivery_review_pearson_test(spark, awkward).first()
    welch_row_count = welch.on_time_rows + welch.late_rows
    expected = [
        ("welch_late_delivery", welch_row_count, welch.t_statistic, *welch[-2:]),
        ("pearson_delivery_review", *pearson),
    ]
    assert_rows(read_table(spark, restarted[0] / "statistics_report"), expected)


def test_refresh_starts_from_scratch_after_completed_run(spark, restarted):
    with pytest.raises(MissingInputError, match="shop_orders"):
        refresh.run_refresh(spark, restarted[0] / "no such source", restarted[0])


def test_refresh_metrics_treat_numeric_ids_as_strings(spark, tmp_path):
    customers_df = literal_table(
        spark, [("007",), ("07",), ("7",)], "customer_unique_id string"
    )
    write_csv(customers_df, tmp_path / exports.CUSTOMER_EXPORT)
    assert (
        refresh._compute_output_metrics(spark, tmp_path, exports.CUSTOMER_EXPORT)
        .first()
        .customers
        == 3
    )


def test_preview_writes_head_and_tail_of_every_table(spark, awkward, tmp_path):
    assert (
        cli.main(
            ["preview", "--source", awkward, "--target", str(tmp_path), "--rows", "2"]
        )
        == 0
    )
    assert len(list(tmp_path.glob("*_preview"))) == 9
    sellers_df = read_table(spark, tmp_path / "sellers_preview").select(
        "side", "place", "seller_id"
    )
    expected = [
        ("head", 1, "s0"),
        ("head", 2, "s1"),
        ("tail", 1, "s9"),
        ("tail", 2, "s8"),
    ]
    assert_rows(sellers_df, expected)


def test_cli_runs_query_with_table_path_override(spark, awkward, tmp_path):
    override_args = ["--table", "order_payments", f"{awkward}/order_payments.parquet"]
    path_args = ["--source", str(tmp_path / "nothing"), "--target", str(tmp_path)]
    assert cli.main(["query", "order_payment_rollup", *path_args, *override_args]) == 0
    actual_df = read_table(spark, tmp_path / "order_payment_rollup")
    assert_matches_sql(actual_df, QUERIES_WITH_SQL["order_payment_rollup"][1], awkward)


def test_cli_returns_nonzero_exit_code_on_missing_input(spark, tmp_path, caplog):
    assert (
        cli.main(["export-customers", "--target", str(tmp_path), "--churn-days", "60"])
        == 1
    )
    assert "analysis_fact does not exist" in caplog.text


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark, monkeypatch):
    monkeypatch.setattr(session, "stored_bytes", lambda *_: 2**40)
    isolated_spark = spark.newSession()
    session.tune_shuffle_partitions(isolated_spark, "any folder")
    assert isolated_spark.conf.get(session.SHUFFLE_PARTITIONS) == "8"
    isolated_spark.conf.unset(session.SHUFFLE_PARTITIONS)
    session.tune_shuffle_partitions(isolated_spark, "any folder")
    assert isolated_spark.conf.get(session.SHUFFLE_PARTITIONS) == "32768"
