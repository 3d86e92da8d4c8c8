import pytest
from pyspark.sql.functions import expr

from tapewatch.functions.measures import rate_pct, trader_band
from tapewatch.jobs.reporting import (
    STAGING_VIEW,
    build_reports,
    check_trades,
    publish_staging_view,
)
from tapewatch.operators.quality import QualityChecks, build_quality_report
from tapewatch.operators.staging import stage_trades
from tapewatch.queries.reporting import flagged_trade_report, trader_risk_report
from tests.building import history, table
from tests.comparing import assert_same_rows, values


def test_risk_bands_use_rate_rounded_half_up(spark):
    expected = {
        (1, 5): (20.0, "HIGH RISK"),
        (1, 10): (10.0, "MEDIUM RISK"),
        (1, 20): (5.0, "LOW RISK"),
        (1, 21): (4.76, "CLEAN"),
        (23, 4_000): (0.58, "CLEAN"),
        (50, 1_001): (5.0, "LOW RISK"),
        (10**12, 3 * 10**12): (33.33, "HIGH RISK"),
    }
    counts = table(
        spark,
        {"part": "bigint", "whole": "bigint"},
        [{"part": p, "whole": w} for p, w in expected],
    )
    risk_bands = counts.withColumn("rate", rate_pct("part", "whole")).withColumn(
        "band", trader_band("rate")
    )
    assert {
        row[:2]: row[2:] for row in values(risk_bands, *risk_bands.columns)
    } == expected


def test_signed_trade_value_uses_raw_order_type(spark):
    staged_df = stage_trades(
        history(spark, *[{"order_type": side} for side in ("BUY", "SELL", "buy", None)])
    )
    assert values(
        staged_df, "order_type", "signed_trade_value", "suspicious_type", by="trade_id"
    ) == [
        ("BUY", 1000.0, "NORMAL"),
        ("SELL", -1000.0, "NORMAL"),
        ("BUY", None, "NORMAL"),
        (None, None, "NORMAL"),
    ]


def test_staging_view_includes_appended_trades(spark, tmp_path):
    path = str(tmp_path / "raw")
    history(spark, {}).write.parquet(path)
    assert publish_staging_view(spark, path).count() == 1
    history(spark, {"stock_symbol": None}, {"quantity": 0}).write.mode(
        "append"
    ).parquet(path)
    assert spark.table(STAGING_VIEW).count() == 2


def test_staging_view_has_fixed_schema_and_is_visible_across_sessions(spark, tmp_path):
    path = str(tmp_path / "anna's raw trades")
    history(spark, {}).drop("suspicious_type").write.parquet(path)
    publish_staging_view(spark, path)
    assert not spark.catalog.getTable(STAGING_VIEW).isTemporary
    assert values(spark.newSession().table(STAGING_VIEW), "suspicious_type") == [
        "NORMAL"
    ]


def test_failed_rebuild_preserves_previous_report(spark, warehouse):
    for num_rows in (1, 2, 3):
        warehouse.publish("some_report", spark.range(num_rows))
        with pytest.raises(Exception, match="disk lost"):
            warehouse.publish(
                "some_report",
                spark.range(9).where(expr("id < 8 OR raise_error('disk lost')")),
            )
        assert warehouse.published("some_report").read().count() == num_rows
        assert spark.newSession().table("some_report").count() == num_rows


def test_build_reports_performs_full_refresh(spark, warehouse):
    warehouse.import_history(
        history(spark, {"is_suspicious": True}, {"trader_id": "BERT"})
    )
    initial_overview = (
        build_reports(warehouse, warehouse.raw_trades.path).overview().toArrow()
    )
    assert_same_rows(
        build_reports(warehouse, warehouse.raw_trades.path).overview(), initial_overview
    )

    warehouse.import_history(history(spark, {"trader_id": "CARA"}))
    reports = build_reports(warehouse, warehouse.raw_trades.path)
    assert values(reports.trader_risk, "trader_id", "trader_risk_label") == [
        ("CARA", "CLEAN")
    ]
    assert reports.flagged_trades.isEmpty()


def test_new_warehouse_has_empty_reports_and_passes_quality_checks(warehouse):
    assert build_reports(warehouse).overview().isEmpty()
    assert check_trades(warehouse).failed == []


def test_reports_are_sorted_by_risk_descending(spark, small_sample_dir):
    for query, column in (
        (flagged_trade_report, "risk_score"),
        (trader_risk_report, "suspicious_rate_pct"),
    ):
        risk_values = [row[column] for row in query(spark, small_sample_dir).collect()]
        assert len(set(risk_values)) > 1
        assert risk_values == sorted(risk_values, reverse=True)


def test_failures_are_counted_per_row_for_nulls_and_per_value_for_other_checks(
    spark, warehouse
):
    sides = [None, None, "HOLD", "hold", "", "buy"]
    warehouse.import_history(
        history(spark, *[{"trade_id": "same", "order_type": side} for side in sides])
    )
    results = check_trades(warehouse)
    assert results.failed == [
        "accepted_values:order_type",
        "not_null:order_type",
        "unique:trade_id",
    ]
    assert values(results.report.where("NOT passed"), "failures", by="check_name") == [
        2,
        2,
        1,
    ]
    assert results.report.count() == 7


def test_quality_report_supports_custom_checks(spark):
    checks = QualityChecks(
        not_null=["trader_desk"], accepted_values={"exchange": ["EXA"]}
    )
    report = build_quality_report(
        history(spark, {"trader_desk": None}, {"exchange": None}), checks
    )
    assert values(report, "column_name", "passed") == [
        ("exchange", True),
        ("trader_desk", False),
    ]
