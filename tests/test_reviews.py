"""Tests for alert cases and analyst decisions, using hand-computed expected results."""

from hashlib import md5

from tests.building import buy, timestamp_at
from tests.comparing import values

SECONDS_PER_HOUR = 3_600
SUSPICIOUS_TRADE = {"is_suspicious": True}


def build_decision_rows(*decisions: tuple[int | None, str, float | None]) -> list[dict]:
    return [
        {
            "decision_id": index,
            "record_id": record_id,
            "outcome": outcome,
            "decided_at": offset and timestamp_at(offset),
        }
        for index, (record_id, outcome, offset) in enumerate(decisions)
    ]


def test_alert_outcomes_use_latest_decision(query):
    trades = [
        SUSPICIOUS_TRADE,
        SUSPICIOUS_TRADE,
        SUSPICIOUS_TRADE,
        {**SUSPICIOUS_TRADE, "quantity": 50_000},
        {},
    ]
    decisions = build_decision_rows(
        *[
            (0, "DISMISSED", 5),
            (0, "confirmed", 5),
            (0, "ESCALATED", 9),
            (0, "DISMISSED", None),
        ],
        *[
            (1, "REOPENED", 7),
            (1, "CONFIRMED", 6),
            (2, " CONFIRMED", 1),
            (3, "DISMISSED", 1),
        ],
        *[(4, "CONFIRMED", 1), (None, "CONFIRMED", 1)],
    )
    outcomes = query("alert_outcomes", *trades, decisions=decisions)
    assert values(outcomes, *outcomes.columns) == [
        ("any", 4, 1, 1, 2, 1, 0, 0.5),
        ("label", 4, 1, 1, 2, 1, 0, 0.5),
        ("price", 0, 0, 0, 0, 0, 0, None),
        ("spoofing", 1, 0, 1, 0, 0, 0, 0.0),
        ("volume", 0, 0, 0, 0, 0, 0, None),
    ]


def test_backlog_reflects_alerts_and_decisions_as_of_each_run(query):
    run_starts = [0, 72 * SECONDS_PER_HOUR, 72 * SECONDS_PER_HOUR + 1]
    runs = [
        {"batch_id": batch_id, "started_at": timestamp_at(start)}
        for batch_id, start in enumerate(run_starts)
    ]
    alerts = [
        {**SUSPICIOUS_TRADE, "batch_id": batch_id} for batch_id in (0, 0, 1, 1, 9)
    ]
    decisions = build_decision_rows(
        (0, "CONFIRMED", run_starts[1]),
        (0, "REOPENED", run_starts[2]),
        (2, "DISMISSED", 1),
    )
    backlog = query("alert_backlog", *alerts, runs=runs, decisions=decisions)
    assert values(
        backlog.where("risk_level = 'LOW'"), *backlog.columns[2:], by="batch_id"
    ) == [
        (2, 2, 0, 0, timestamp_at(0)),
        (4, 2, 0, 0, timestamp_at(0)),
        (4, 3, 1, 2, timestamp_at(0)),
    ]
    assert (
        values(backlog.where("risk_level <> 'LOW'"), *backlog.columns[2:])
        == [(0, 0, 0, 0, None)] * 6
    )


def test_alert_gap_over_30_minutes_starts_new_case(query):
    alerts = [buy(offset, **SUSPICIOUS_TRADE) for offset in (1_800, 0, 3_601)]
    cases = query(
        "alert_cases", *alerts, buy(2_700), {**SUSPICIOUS_TRADE, "timestamp": "?"}
    )
    assert values(cases, "case_id", *cases.columns[3:]) == [
        (1, timestamp_at(0), timestamp_at(1_800), 2, 1, 200),
        (2, timestamp_at(3_601), timestamp_at(3_601), 1, 1, 100),
    ]


def test_review_sample_selects_lowest_hashes_per_risk_level(query):
    sample = query("review_sample", *[{}] * 30, SUSPICIOUS_TRADE)
    expected_ids = sorted(
        sorted(
            range(30), key=lambda record_id: md5(f"42:{record_id}".encode()).hexdigest()
        )[:25]
    )
    assert values(
        sample, "record_id", "risk_level", "stratum_size", "sample_weight"
    ) == [
        *[(record_id, "CLEAN", 30, 1.2) for record_id in expected_ids],
        (30, "LOW", 1, 1.0),
    ]
