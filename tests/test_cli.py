import shlex
from pathlib import Path

import pytest

from tapewatch.cli import main
from tapewatch.jobs.backfill import stored_alerts
from tapewatch.jobs.merging import TradeLedger, TraderFeatureStore
from tapewatch.queries import catalog
from tests.awkward_tables import write_tables
from tests.building import (
    buy,
    make_event,
    timestamp_at,
    order_events,
    make_records,
    sell,
)
from tests.comparing import values


@pytest.fixture
def tapewatch(spark, warehouse, tmp_path):
    """Return a CLI runner that expands uppercase placeholders into path options."""
    write_tables(
        tmp_path,
        feed=make_records(
            [
                buy(),
                sell(),
                buy(5, quantity=40_000, price=20.0, is_suspicious=True),
                {"price": None},
            ]
        ),
        history=make_records(
            [{"trade_id": "old", "ingestion_timestamp": timestamp_at(0)}] * 2
        ),
        runs=[{"batch_id": 0, "started_at": timestamp_at(60), "run_type": "manual"}],
        events=order_events(
            make_event("NEW", 0), make_event("FILL", 1), make_event("CANCEL", 2)
        ),
    )
    path_options = {
        "DATA": f"--data={tmp_path}",
        "FEED": f"--feed={tmp_path}/trade_feed.parquet",
        "HISTORY": f"--history={tmp_path}/trade_history.parquet",
        "EVENTS": f"--events={tmp_path}/order_events.parquet",
        "RUNS": f"--runs={tmp_path}/ingest_runs.parquet",
        "TOPIC": f"--topic-folder={tmp_path}/topic",
        "MODEL": f"--model-folder={tmp_path}/model",
        "WAREHOUSE": f"--warehouse={warehouse.root}",
        "OUTPUT": f"--output={warehouse.path('output')}",
    }
    return lambda command: main(
        [path_options.get(arg, arg) for arg in shlex.split(command)]
    )


def read_stored_values(warehouse, table: str, *columns: str) -> list:
    report = warehouse.published(table)
    return values(
        (
            report.read()
            if report.exists()
            else warehouse.spark.read.parquet(warehouse.path(table))
        ),
        *columns,
    )


def test_pipeline_runs_stage_by_stage(tapewatch, warehouse):
    assert tapewatch("publish FEED TOPIC") == 0
    assert tapewatch("ingest TOPIC WAREHOUSE RUNS --order-size 40000") == 0
    assert tapewatch("report WAREHOUSE") == 0
    assert tapewatch("check WAREHOUSE") == 0
    assert read_stored_values(warehouse, "mart_flagged_trades", "risk_level") == [
        "HIGH",
        "LOW",
        "LOW",
    ]
    assert read_stored_values(
        warehouse, "trader_band_history", "valid_from", "trader_risk_label"
    ) == [(timestamp_at(60), "HIGH RISK")]

    from_clause = "stg_trades JOIN cleaned_trades USING (trade_id) JOIN mart_flagged_trades USING (trade_id)"
    assert (
        tapewatch(
            f"sql 'SELECT signed_trade_value FROM {from_clause}' WAREHOUSE OUTPUT"
        )
        == 0
    )
    assert read_stored_values(warehouse, "output", "signed_trade_value") == [
        -1_000.0,
        1_000.0,
        800_000.0,
    ]


def test_failed_checks_return_nonzero_exit_code(tapewatch, warehouse):
    assert tapewatch("import-history HISTORY WAREHOUSE") == 0
    assert tapewatch("daily FEED TOPIC WAREHOUSE") == 1
    assert tapewatch("check WAREHOUSE") == 1
    assert read_stored_values(warehouse, "mart_trader_risk", "total_trades") == [5]

    assert tapewatch("compact WAREHOUSE") == 0
    assert (
        tapewatch(f"check WAREHOUSE --raw-trades {warehouse.path('compacted_trades')}")
        == 0
    )


def test_quarantine_monitor_and_predict_consume_topic(tapewatch, warehouse):
    tapewatch("publish FEED TOPIC")
    tapewatch("quarantine TOPIC WAREHOUSE")
    assert read_stored_values(
        warehouse, "quarantined_messages", "record_id", "reason"
    ) == [(3, "no_price")]
    tapewatch("monitor wash-pairs TOPIC WAREHOUSE OUTPUT")
    assert read_stored_values(
        warehouse, "output", "buy_record_id", "sell_record_id"
    ) == [(0, 1)]
    tapewatch("train suspicion HISTORY FEED MODEL")
    tapewatch("predict TOPIC WAREHOUSE MODEL")
    assert read_stored_values(
        warehouse, "monitors/model-scoring/model_scores", "trade_id"
    ) == ["T0", "T1", "T2"]


def test_maintenance_commands(tapewatch, warehouse):
    tapewatch("merge HISTORY FEED WAREHOUSE RUNS")
    assert values(TradeLedger(warehouse).read(), "trade_id") == [
        "T0",
        "T1",
        "T2",
        "old",
    ]
    assert values(TraderFeatureStore(warehouse).read(), "total_trades") == [5]
    tapewatch("backfill FEED WAREHOUSE --price-deviation-pct 30")
    assert values(stored_alerts(warehouse), "record_id") == [2]
    assert read_stored_values(warehouse, "score_changes", "alert_change") == [
        "withdrawn",
        "withdrawn",
    ]
    tapewatch("export-evidence FEED WAREHOUSE --order-size 40000")
    assert Path(warehouse.path("alert_evidence/trade_date=2025-03-03")).is_dir()


def test_queries_are_listed_and_run_by_name(tapewatch, warehouse, capsys):
    tapewatch("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog()
    )
    tapewatch("query labelled_trades DATA OUTPUT")
    assert read_stored_values(warehouse, "output", "record_id") == [2]


@pytest.mark.parametrize(
    "line",
    ["ingest WAREHOUSE", "ingest WAREHOUSE TOPIC --brokers x", "query unknown DATA"],
)
def test_invalid_arguments_exit_with_usage_error(tapewatch, line):
    with pytest.raises(SystemExit, match="2"):
        tapewatch(line)
