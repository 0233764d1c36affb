"""Check that the cost of a small micro-batch does not grow with stored state. All messages are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest

from tests.rows import FakeProducer, at, frame, values
from tillstream import tables
from tillstream.operators import pruning
from tillstream.plans import sales
from tillstream.session import create_empty_df, temporary_settings
from tillstream.sources.brokers import FolderBroker
from tillstream.sources.topics import LOGS, ORDERS, SALES
from tillstream.streaming import live_orders, live_sales, live_visitors
from tillstream.streaming.monitor import await_queries
from tillstream.warehouse import Warehouse

# Job name -> (start function, initial state table, source topic).
JOBS = {
    "order states": (live_orders.start_order_states, tables.ORDERS, ORDERS),
    "unpaid alerts": (live_orders.start_unpaid_alerts, None, ORDERS),
    "payment matches": (live_sales.start_payment_matches, None, LOGS),
    "sessions": (live_visitors.start_sessions, None, LOGS),
    "leaderboard": (live_sales.start_leaderboard, tables.SALES, SALES),
}


def event(number: int) -> dict:
    """Build a message for any topic with unique user, order and product keys, `number` seconds after midnight."""
    keys = {"user_id": number, "product_id": number, "order_number": f"ORD-{number:07}"}
    event_time = at("00:00") + timedelta(seconds=number)
    return {
        **keys,
        "status": "created",
        "action": "payment",
        "amount": 1,
        "timestamp": event_time,
    }


def get_row_io_counts(spark, query) -> tuple[int, int]:
    """Return the number of rows read and written by a finished streaming query, from Spark's stage metrics."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(query.runId)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.outputRecords() for stage in stages
    )


@pytest.mark.parametrize("name", JOBS)
def test_batch_io_does_not_scale_with_state_size(spark, streams, tmp_path, name):
    start_job, initial_table, topic = JOBS[name]

    def measure_batch_io(state_size: int) -> tuple[int, int]:
        producer = FakeProducer(tmp_path / f"topics-{state_size}")
        warehouse = Warehouse(spark, str(tmp_path / f"shop-{state_size}"))
        isolated_streams = replace(
            streams, warehouse=warehouse, broker=FolderBroker(str(producer.folder))
        )
        # The small batch contains the oldest key, the newest key and a new key that advances event time.
        for event_numbers in (range(state_size), [0, state_size - 1, state_size + 5]):
            producer.send(topic, *map(event, event_numbers))
            await_queries(
                query := start_job(
                    isolated_streams,
                    *(
                        [create_empty_df(spark, initial_table.schema)]
                        if initial_table
                        else []
                    ),
                )
            )
        return get_row_io_counts(spark, query)

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        (small_state_reads, small_state_writes), (
            large_state_reads,
            large_state_writes,
        ) = measure_batch_io(5_000), measure_batch_io(50_000)
    assert 0 < large_state_writes == small_state_writes < 50
    # The leaderboard is exempt because ranking reads all totals.
    assert name == "leaderboard" or 0 < large_state_reads <= 1.5 * small_state_reads


def test_daily_sales_processes_only_writes_since_last_run(
    spark, warehouse, monkeypatch
):
    sales_table = warehouse.table(tables.SALES)
    original_refresh = sales.refresh_daily_sales
    processed_batches = []

    def refresh_spy(warehouse, arrivals, batch):
        processed_batches.append(values(arrivals, "sale_id"))
        return original_refresh(warehouse, arrivals, batch)

    monkeypatch.setattr(sales, "refresh_daily_sales", refresh_spy)
    for sale_ids in ("ab", "bc"):
        sales_table.append(
            frame(
                spark,
                sales_table.spec.schema,
                [{"sale_id": sale_id, "event_ts": at("10:00")} for sale_id in sale_ids],
            )
        )
        assert sales.catch_up_daily_sales(warehouse) == ["2026-04-13"]
    assert sales.catch_up_daily_sales(warehouse) == []
    sales_table.compact()
    assert sales.catch_up_daily_sales(warehouse) == []
    assert processed_batches == [[("a",), ("b",)], [("b",), ("c",)], []]
    assert values(warehouse.read("daily_sales"), "sale_count") == [(3,)]


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_key_range_filter_covers_clustered_keys_and_outliers(spark, monkeypatch, kind):
    monkeypatch.setattr(pruning, "MAX_RANGES", 8)
    stored_df = spark.range(100_000).selectExpr(
        "id", f"CAST(lpad(id, 7, '0') AS {kind}) AS key"
    )
    batch_df = stored_df.where("id IN (3, 40000) OR id >= 99700")
    assert values(
        stored_df.where(pruning.build_key_range_filter(batch_df, "key"))
    ) == values(batch_df)


def test_time_range_filter_bounds_are_inclusive(spark):
    periods = [(at("08:00"), at(end)) for end in ("09:29:59.999999", "09:30")]
    periods += [(at(start), at("12:00")) for start in ("10:30", "10:30:00.000001")]
    range_filter = pruning.build_time_range_filter(
        frame(spark, "time timestamp", [[at("10:00")]]),
        "time",
        timedelta(minutes=30),
        "a",
        "b",
    )
    assert (
        values(frame(spark, "a timestamp, b timestamp", periods).where(range_filter))
        == periods[1:3]
    )
