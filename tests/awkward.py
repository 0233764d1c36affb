"""Generate small export tables with a high density of edge cases.

All data is synthetic, including the corrupted payloads. Values are drawn from narrow ranges so that ties,
duplicate keys and boundary timestamps are common.
"""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq

from tests.rows import arrow_table, at
from tillstream.shop import ACTIONS, FINAL_STATUSES, OPEN_STATUSES
from tillstream.sources.exports import EXPORT_SCHEMAS
from tillstream.sources.topics import LOGS, ORDERS, SALES, Topic

_HISTORICAL_DAYS = [
    "2025-03-09",
    "2026-03-01",
    "2026-03-02",
    "2026-03-15",
    "2026-03-29",
    "2026-03-30",
    "2026-04-10",
]
_STORED_DAYS = [*_HISTORICAL_DAYS, "2026-04-11", "2026-04-12", "2026-04-13"]
_TOPIC_DAYS = ["2026-04-13", "2026-04-15", "2026-04-16"]
_MINUTES = [0, 0, 1, 5, 6, 30, 60, 61, 120, 1433, 1434, 1439]
_AMOUNTS = [
    Decimal(text)
    for text in ("-2.50", "0.00", "0.50", "9.99", "9.99", "19.98", "99999999.99")
]
_COLUMN_VALUES = {
    "user_id": [7, 7, 7, 7, -1, 0, 1, 2, 3, 2**62],
    "product_id": [1, 1, 1, 2, 2, 3, 4, 10, -5, 2**40],
    "quantity": [1, 1, 2, 0, -1, 2**31 - 1],
    "amount": _AMOUNTS,
    "price": _AMOUNTS,
    "total": _AMOUNTS,
    "action": [*ACTIONS, *ACTIONS, "PAYMENT", ""],
    "page": [
        "home",
        "cart",
        "catalog",
        "Cart",
        "cart ",
        "",
        "cé",
        "c～",
        "c\U0001f6d2",
    ],
    "status": [
        *["created"] * 6,
        *OPEN_STATUSES,
        *OPEN_STATUSES,
        *FINAL_STATUSES,
        "PAID",
        "",
    ],
    "order_number": [
        *["ORD-0"] * 15,
        *(f"ORD-{number}" for number in range(1, 30)),
        "ord-1",
        "",
    ],
}
_CSV_NUMBERS = [
    "1",
    "1",
    "2",
    "3",
    "0",
    "-4",
    "+5",
    "007",
    '"2"',
    "",
    '""',
    " 1",
    "1.0",
    "9223372036854775808",
    "٣",
]
_CSV_DAYS = [
    "2019-12-31",
    "2020-01-01",
    "2020-01-05",
    "2020-01-06",
    "2020-02-14",
    "2020-02-29",
    "2020-03-01",
]


def write_exports(folder: Path, seed: int = 1, size: int = 300) -> None:
    """Write each export table as Parquet, with roughly `size` rows."""
    for name, rows in _TestDataGenerator(seed, size).tables().items():
        pq.write_table(
            arrow_table(EXPORT_SCHEMAS[name], rows), folder / f"{name}.parquet"
        )


class _TestDataGenerator:
    def __init__(self, seed: int, size: int):
        self._random = random.Random(seed)
        self._size = size

    def tables(self) -> dict[str, list]:
        pick, indices = self._pick, range(self._size)
        days = [date.fromisoformat(day) for day in (*_CSV_DAYS, "2020-01-04")]
        orders = [
            {**row, "order_id": f"id{i}"}
            for i, row in enumerate(self._stored(ORDERS), self._size // 4)
        ]
        models = ["incremental_model", "full_model", "Full_Model"]
        return {
            **{topic.export: self._messages(topic) for topic in (LOGS, ORDERS, SALES)},
            "log_history": self._with_copies(
                [self._event(LOGS, _STORED_DAYS) for _ in range(3 * self._size)]
            ),
            "sale_history": self._with_copies(self._stored(SALES)),
            "order_history": orders,
            "metric_history": self._with_copies([self._metric() for _ in indices]),
            "product_prices": [
                (product_id, Decimal("9.99"))
                for product_id in (1, 2, 3, 99)[: self._size]
            ],
            "model_csv_lines": [(3 * i, self._line()) for i in indices],
            "model_rows": [
                (pick(range(5)), pick(range(-1, 4)), self._random.choice(days))
                for _ in indices[::3]
            ],
            "model_intervals": [
                (models[i % 3], *self._random.choices(days, k=2)) for i in indices[:9]
            ],
            "staff_salaries": [
                (pick(range(40)), pick(["Ada", "", " "]), pick([-1, 0, 10]))
                for _ in indices[::5]
            ],
        }

    def _pick(self, choices: Sequence) -> Any:
        return None if self._random.random() < 0.08 else self._random.choice(choices)

    def _instant(self, days: Sequence[str]) -> datetime:
        choice = self._random.choice
        return at(choice(days)) + timedelta(
            minutes=choice(_MINUTES), microseconds=choice([0, 0, 0, 1, -1])
        )

    def _event(self, topic: Topic, days: Sequence[str]) -> dict[str, Any]:
        overrides = {
            topic.id_column: [f"id{self._random.randrange(self._size // 2)}"],
            "event_ts": [self._instant(days)],
        }
        return {
            name: self._pick({**_COLUMN_VALUES, **overrides}[name])
            for name in topic.columns
        }

    def _positions(
        self, topic: Topic, num_offsets: int, num_partitions: int
    ) -> list[dict[str, Any]]:
        indices = self._random.sample(range(num_offsets * num_partitions), self._size)
        # Offsets straddle the 2**32 boundary.
        positions = [
            (2**32 - 50 + i // num_partitions, i % num_partitions) for i in indices
        ]
        return [
            {
                "kafka_offset": offset,
                "kafka_partition": partition,
                "kafka_topic": topic.name,
            }
            for offset, partition in positions
        ]

    def _stored(self, topic: Topic) -> list[dict[str, Any]]:
        return [
            {**self._event(topic, _STORED_DAYS), **position}
            for position in self._positions(topic, self._size // 2, 3)
        ]

    def _messages(self, topic: Topic) -> list[dict[str, Any]]:
        arrival_times = [
            at(day) + timedelta(minutes=minute)
            for day in _TOPIC_DAYS
            for minute in _MINUTES
        ]
        return [
            {
                **position,
                "broker_ts": self._random.choice(arrival_times),
                "payload": self._payload(topic),
            }
            for position in self._positions(topic, self._size * 2 // 3, 4)
        ]

    def _payload(self, topic: Topic) -> bytes | None:
        fields = self._event(topic, _TOPIC_DAYS)
        if event_ts := fields.pop("event_ts"):
            tz = timezone(timedelta(minutes=self._random.choice([0, 330, -480])))
            fields["timestamp"] = self._random.choice(
                [event_ts.astimezone(tz), event_ts.replace(tzinfo=None)]
            ).isoformat()
        malformed_fields = [
            {"user_id": "3"},
            {"user_id": 3.5},
            {"user_id": {"user_id": 1}},
            {"timestamp": "soon"},
            {"Page": [1]},
        ]
        fields.update(self._random.choice([*malformed_fields, *[{}] * 30]))
        payload = json.dumps(
            fields, default=self._random.choice([float, str]), ensure_ascii=False
        ).encode()
        return self._random.choice(
            [None, b"", b"[]", b"\xff\xfe", payload[:-1], *[payload] * 60]
        )

    def _metric(self) -> tuple:
        window_start = self._instant(["2026-04-12", "2026-04-13"]).replace(
            second=0, microsecond=0
        )
        key = self._pick(_COLUMN_VALUES["action"]), self._pick(_COLUMN_VALUES["page"])
        return (
            window_start,
            window_start + timedelta(minutes=1),
            *key,
            self._random.randrange(1, 4),
        )

    def _line(self) -> str:
        choice = self._random.choice
        day = choice(
            [*_CSV_DAYS, *_CSV_DAYS, '"2020-01-02"', "", "2020-02-30", "2020-1-1"]
        )
        line = f"{choice(_CSV_NUMBERS)},{choice(_CSV_NUMBERS)},{day}"
        return choice(["", "id,item_id,event_date", f"{line},", "1,2", *[line] * 30])

    def _with_copies(self, rows: list) -> list:
        return [*rows, *rows[::7], *rows[:1] * 20]
