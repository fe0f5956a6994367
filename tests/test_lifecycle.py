"""Tests for cancellations, cohorts and cluster history against reference implementations and hand-computed results."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from tests.builders import IDENTITY_SCALING, line, make_raw_lines, rows, sold, table
from tests.comparison import run_sql
from tests.faults import stopping_at
from tests.scalable_plans import written_plans
from tillscope.jobs import cluster_history
from tillscope.operators import cancellations
from tillscope.operators.cancellations import net_cancellations
from tillscope.operators.clustering.model import ClusterModel
from tillscope.operators.cohorts import cohort_retention
from tillscope.plans import lifecycle
from tillscope.plans import sql_fragments as sql
from tillscope.schemas import CUSTOMER_UPDATE


def reference_net_cancellations(transactions):
    """Net cancellations against sales in LIFO order and return the expected metrics for each customer.

    Each transaction is a (customer, product, time, is_cancellation, invoice, price, quantity) tuple.
    """
    sale_stacks = defaultdict(list)
    metrics_by_customer = defaultdict(lambda: [0] * 6)
    for customer, product, _, is_cancellation, invoice, price, quantity in sorted(
        transactions
    ):
        stack, metrics, unmatched = (
            sale_stacks[customer, product],
            metrics_by_customer[customer],
            abs(quantity),
        )
        if not is_cancellation:
            stack.append([invoice, price, quantity])
            metrics[2] += price * quantity
            continue
        for sale in reversed(stack):
            matched = min(unmatched, sale[2])
            sale[2], unmatched, metrics[0], metrics[3] = (
                sale[2] - matched,
                unmatched - matched,
                metrics[0] + matched,
                metrics[3] + matched * sale[1],
            )
        metrics[1] += unmatched
    for customer, metrics in metrics_by_customer.items():
        remaining = [
            sale
            for (buyer, _), stack in sale_stacks.items()
            if buyer == customer
            for sale in stack
            if sale[2]
        ]
        metrics[4:] = sum(price * units for _, price, units in remaining), len(
            {sale[0] for sale in remaining}
        )
    return {
        customer: pytest.approx(metrics)
        for customer, metrics in metrics_by_customer.items()
    }


def index_by_customer(df):
    return {customer: metrics for customer, *metrics in df.collect()}


def test_net_cancellations_matches_reference_on_invoice_history(spark, small_dir):
    transactions_sql = f"""
        SELECT {sql.CLEAN_CUSTOMER}, StockCode, {sql.PARSED_DATE} AS moment, InvoiceNo LIKE 'C%' AS cancels,
               InvoiceNo, UnitPrice, Quantity
        FROM (SELECT DISTINCT * FROM invoice_lines)
        WHERE {sql.IS_COMPLETE} AND moment IS NOT NULL
          AND (cancels OR Quantity > 0 AND UnitPrice > 0 AND isfinite(UnitPrice))"""
    expected = reference_net_cancellations(
        tuple(row.values()) for row in run_sql(small_dir, transactions_sql).to_pylist()
    )
    assert index_by_customer(lifecycle.net_cancellations(spark, small_dir)) == expected


def test_net_cancellations_matches_reference_on_dense_data_with_ties(spark):
    randint = random.Random(0).randint
    transactions = {
        (
            str(randint(1, 40)),
            "AB"[randint(0, 1)],
            (randint(1, 6), randint(8, 10)),
            randint(0, 4) < 2,
            str(randint(1, 9)),
            randint(1, 4),
            randint(1, 9),
        )
        for _ in range(1500)
    }
    lines = [
        line(
            CustomerID=customer,
            StockCode=product,
            InvoiceDate=f"3/{day}/2024 {hour}:00",
            InvoiceNo="C" * is_cancellation + invoice,
        )
        | {
            "UnitPrice": float(price),
            "Quantity": -quantity if is_cancellation and price > 1 else quantity,
        }
        for customer, product, (
            day,
            hour,
        ), is_cancellation, invoice, price, quantity in transactions
    ]
    assert index_by_customer(
        net_cancellations(make_raw_lines(spark, *lines, *lines[:99]))
    ) == reference_net_cancellations(transactions)


def test_cohort_retention_includes_months_without_purchases(spark):
    purchases = [("1", "12/5/2023"), ("2", "12/9/2023"), ("1", "2/1/2024")]
    lines_df = sold(
        spark,
        *(
            line(CustomerID=customer, InvoiceDate=f"{day} 9:00")
            for customer, day in purchases
        ),
    )
    assert rows(cohort_retention(lines_df)) == [
        ("2023-12", 0, 2, 2, 0, 100, 2, 1),
        ("2023-12", 1, 2, 0, 0, 0, 0, 1),
        ("2023-12", 2, 2, 1, 1, 50, 1, 1.5),
    ]
    assert rows(cohort_retention(sold(spark))) == []


def test_cluster_history_applies_late_and_corrected_records_after_interruption(
    spark, tmp_path
):
    randint = random.Random(1).randint
    start = datetime(2025, 1, 1)
    base = [
        {"update_id": -1, "CustomerID": customer, "measured_at": start, "Recency": 0}
        for customer in ("0", "untouched")
    ]
    updates = [
        {
            "update_id": i,
            "batch_no": randint(1, 2),
            "CustomerID": str(randint(0, 4)),
            "Recency": 10 * (randint(0, 3) == 0),
        }
        | {"measured_at": start + timedelta(hours=4 * randint(-6, 30))}
        for i in range(250)
    ]
    history = cluster_history.ClusterHistory(spark, str(tmp_path), parts=2)
    history.start(
        table(spark, base, CUSTOMER_UPDATE),
        ClusterModel(IDENTITY_SCALING, {0: (0, 0, 0), 10: (10, 0, 0)}),
        start,
    )
    updates_df = table(
        spark,
        [*updates, *updates[:9], updates[0] | {"update_id": 999, "CustomerID": None}],
        CUSTOMER_UPDATE,
    )
    with stopping_at(
        cluster_history, "write_document", lambda *args: len(args[-1]) == 3
    ):
        history.apply_updates(updates_df)
    for _ in range(2):
        history.apply_updates(updates_df)

    cluster_by_key = {
        (record["CustomerID"], record["measured_at"]): record["Recency"]
        for record in base + updates
    }
    expected = []
    for customer, customer_keys in groupby(sorted(cluster_by_key), lambda key: key[0]):
        runs = [
            (cluster, [timestamp for _, timestamp in keys])
            for cluster, keys in groupby(customer_keys, cluster_by_key.get)
        ]
        for (prev_cluster, _), (cluster, timestamps), (_, next_timestamps) in zip(
            [(None, None), *runs], runs, [*runs[1:], (None, [None])]
        ):
            expected.append(
                (
                    customer,
                    timestamps[0],
                    next_timestamps[0],
                    cluster,
                    prev_cluster,
                    len(timestamps),
                )
            )
    assert rows(history.read().drop("Cluster_Type")) == expected


def test_net_cancellations_default_path_shuffles_once_and_matches_hot_key_path(
    spark, monkeypatch
):
    rng = random.Random(8)
    transactions = [
        line(
            InvoiceNo=rng.choice(["1", "2", "3", "C4"]),
            StockCode=rng.choice("AB"),
            Quantity=rng.randint(1, 6),
            InvoiceDate=f"3/{rng.randint(1, 4)}/2024 9:0{rng.randint(0, 1)}",
            UnitPrice=rng.choice([0.5, 2.0]),
            CustomerID=f"{rng.randint(1, 12)}{rng.choice(['', '.0'])}",
        )
        for _ in range(200)
    ]
    raw_df = make_raw_lines(spark, *transactions, *transactions[:20])
    with written_plans() as captured_plans:
        baseline_df = net_cancellations(raw_df)
    assert (
        not captured_plans
        and baseline_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )

    monkeypatch.setattr(
        cancellations, "hot_key_condition", lambda *_: "customer != '1'"
    )
    assert rows(net_cancellations(raw_df)) == rows(baseline_df)
