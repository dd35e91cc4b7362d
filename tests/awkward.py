"""Synthetic tables covering the edge cases that the schemas allow.

The data includes nulls in non-ID columns, duplicate rows, orphaned foreign keys, tied dates and
amounts, and misspelled labels. Keys are skewed: one customer and one subscription each account
for a third of the fact rows. All corrupted text here is synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from seepmeter.schemas import STAR_TABLES, TABLES
from tests.small_business import PLANS

NON_NULL_COLUMNS = {
    "subscription_id",
    "customer_id",
    "event_time",
    "received_at",
    "op",
    "payment_id",
}
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'say "no", twice',
    "back\\slash\\",
    "two\r\nlines\n",
    "Ünï 😀",
    "￮",
]
LABELS = {
    "region": ["Eastshore", "Southvale", "Northmoor", "Outer Isles", "eastshore", ""],
    "segment": ["Solo", "Solo", "Corporate", "Public & Éducation", "Solo ", "all"],
    "acquisition_channel": ["Banner", "Webinar", *EDGE_CASE_STRINGS],
    "billing_cycle": ["Monthly", "Monthly", "Monthly", "Annual", "monthly"],
    "cancel_reason": [
        "Payment Failure",
        "payment failure",
        "Price",
        *EDGE_CASE_STRINGS,
    ],
    "outcome": [
        "active",
        "downgraded",
        "churned",
        "payment_failed_churn",
        "expired",
        "Expired",
    ],
    "months_active": [-2, 0, 1, 2, 3, 13, 40],
    "retry_count": [0, 1, 2, 3],
    "recovered": [0, 0, 0, 0, 1, 2],
    "renewed": [1, 1, 1, 0, 2],
    "auto_renew": [1, 0, 2],
    "failed": [True, False, False],
    "discount_pct": [
        "0",
        "0",
        "0",
        "0.05",
        "0.15",
        "0.1501",
        "0.3",
        "0.3333",
        "-0.03",
        "1.25",
    ],
}
SUBSCRIPTION_STATUSES = (
    ["Active"] * 4 + ["Churned"] * 3 + ["Expired"] * 2 + ["Paused", "active"]
)
PAYMENT_STATUSES = ["Success"] * 4 + ["Failed"] * 5 + ["Pending", "Failed "]
AMOUNTS = ["0", "12.50", "12.50", "19", "49", "99", "180", "0.05", "-12.50", "2496"]
MALFORMED_VALUES = [
    "",
    "2024-02-30",
    "1.234",
    "1e3",
    " 7",
    "+7",
    "7.",
    'a"b',
    '"open',
    "99999999999",
    '""',
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    rows_by_table = {
        "dim_plans": PLANS,
        "dim_customers": generator.rows("dim_customers", _make_ids("C", 40)),
        "fact_subscriptions": generator.repeated(
            generator.rows("fact_subscriptions", _make_ids("S", 90))
        ),
        "fact_payments": generator.repeated(
            generator.rows("fact_payments", _make_ids("P", 900))
        ),
        "fact_downgrades": generator.repeated(
            generator.rows("fact_downgrades", _make_ids("D", 120))
        ),
        "fact_renewals": generator.repeated(
            generator.rows("fact_renewals", _make_ids("R", 500))
        ),
        "subscription_intake": generator.rows(
            "subscription_intake", _make_ids("S", 90)
        ),
        "plan_changes": generator.repeated(generator.rows("plan_changes", range(600))),
        "charge_attempts": generator.repeated(
            generator.rows("charge_attempts", range(1500))
        ),
        "payment_feed": generator.feed("fact_payments", _make_ids("P", 980)[800:]),
        "subscription_feed": generator.feed(
            "fact_subscriptions", _make_ids("S", 120)[50:]
        ),
    }
    rows_by_table["csv_lines"] = generator.delivery(rows_by_table)
    return rows_by_table


def _make_ids(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{number}" for number in range(count)]


class _EdgeCaseGenerator(random.Random):
    def rows(self, table: str, ids) -> list[dict]:
        key, *columns = TABLES[table].names
        return [
            {key: id_, **{name: self.value(table, name) for name in columns}}
            for id_ in ids
        ]

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 8) + [rows[1]] * (len(rows) // 10)
        )
        self.shuffle(rows)
        return rows

    def value(self, table: str, column: str) -> object:
        if column not in NON_NULL_COLUMNS and self.random() < 0.07:
            return None
        if column in LABELS:
            return self.choice(LABELS[column])
        if column == "status":
            is_payment = table == "fact_payments"
            return self.choice(
                PAYMENT_STATUSES if is_payment else SUBSCRIPTION_STATUSES
            )
        if column == "customer_id":
            return f"C{self.skewed(45)}"
        if column == "subscription_id":
            return f"S{self.skewed(100)}"
        if column.endswith("plan_id"):
            return self.choice([plan["plan_id"] for plan in PLANS] + ["GONE"])
        if column.endswith("reason"):
            return self.choice(["No funds", "Old card", *EDGE_CASE_STRINGS])
        if column.endswith("date"):
            jitter_days = self.choice([0, 0, 0, 0, 1, -1, 7, 8])
            return date(2024, 12, 31) + timedelta(
                days=30 * self.randint(-16, 2) + jitter_days
            )
        return Decimal(self.choice(AMOUNTS))

    def skewed(self, num_keys: int) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(num_keys)

    def feed(self, table: str, ids: list[str]) -> list[dict]:
        key = TABLES[table].names[0]
        events = []
        for event_id, row in enumerate(
            self.rows(table, self.choices(ids, k=3 * len(ids)))
        ):
            event_time = datetime(2025, 1, 3) + timedelta(hours=3 * self.randrange(16))
            delay = self.choice(
                [-0.5, 0, 1.5, 60, 60, 60, 7200, 7200.5, 7201, 6 * 86400]
            )
            op = self.choice(["upsert"] * 5 + ["delete", "DELETE"])
            event = {
                "event_id": event_id,
                "event_time": event_time,
                "received_at": event_time + timedelta(seconds=delay),
                "op": op,
            }
            events.append(event | ({key: row[key]} if op == "delete" else row))
        return self.repeated(events)

    def delivery(self, rows_by_table: dict[str, list[dict]]) -> list[dict]:
        lines = []
        for table, schema in STAR_TABLES.items():
            header = ",".join(schema.names)
            body = [
                self.line([row[name] for name in schema.names])
                for row in rows_by_table[table]
            ]
            files = {
                "good": [header, *body, "", "  ", None, header],
                "swapped": [",".join(reversed(schema.names)), *body[:3]],
                "blank": [""],
                "bare": [header],
            }
            for variant, content in files.items():
                lines += [
                    (table, f"{table}_{variant}.csv", *line)
                    for line in enumerate(content, 1)
                ]
            lines.append((table, f"{table}_headless.csv", 2, body[0]))
        lines += [("notes", "notes.csv", 1, "note"), ("notes", "notes.csv", 2, "hello")]
        self.shuffle(lines)
        return [
            dict(zip(TABLES["csv_lines"].names, (n, *line)))
            for n, line in enumerate(lines)
        ]

    def line(self, values: list) -> str:
        fields = [self.field(value) for value in values]
        random_value = self.random()
        if random_value < 0.2:
            fields[self.randrange(len(fields))] = self.choice(MALFORMED_VALUES)
        elif random_value < 0.24:
            fields = self.choice([fields[:-1], [*fields, ""]])
        return ",".join(fields)

    def field(self, value: object) -> str:
        text = "" if value is None else " ".join(str(value).splitlines())
        if '"' in text or "," in text or self.random() < 0.03:
            return '"' + text.replace('"', '""') + '"'
        return text
