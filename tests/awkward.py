"""Generate small source tables with a high rate of edge cases and malformed records.

All data is synthetic, including the names, addresses and deliberately corrupted strings.
"""

import json
import random
import re
from datetime import datetime, timedelta
from decimal import Decimal

# In the test session's time zone, the DST transition skips from 02:00 to 03:00 on 2024-03-10.
BOUNDARY_DATES = [
    datetime(2023, 12, 31),
    datetime(2024, 1, 31),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10),
]
CURSOR = datetime(2024, 3, 10, 2, 30)

EDGE_CASE_NUMBERS = [
    *(
        "@0@",
        "@-0.0@",
        "@4.5@",
        "@4.49@",
        "@4.495@",
        "@-10.5@",
        "@0.005@",
        "@-0.004@",
        "@1e2@",
        "@2.5E-1@",
        "@3.0@",
    ),
    *(
        "@2.6749999999999998@",
        "@12345678.125@",
        "@2147483647.4@",
        "@2147483647.5@",
        "@999999999999.995@",
        "@1e40@",
    ),
    *(
        "12.50",
        "-3",
        "007",
        "1e2",
        " 5",
        "5\n",
        "+5",
        ".5",
        "5.",
        "",
        "n/a",
        "NaN",
        "１２",
        True,
        None,
        [1],
        {"a": 1},
    ),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2024-02-30 10:00:00",
        "2024-03-10",
        "2024-03-10 24:00:00",
        "2024-03-10 10:00:60",
        "2024-3-1 1:00:00",
        "soon",
        "",
    ),
    *(
        "2024-03-10 10:00:00.1234567",
        " 2024-03-10 10:00:00",
        "2024-03-10 10:00:00\n",
        "0000-01-01 00:00:00",
        None,
        5,
    ),
    *(
        "2021-12-31 23:59:59.7",
        "2022-01-01 00:00:00",
        "2499-12-31 23:59:59.5",
        "2500-01-01 00:00:00",
    ),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " padded\t",
    'say "hi" \\ \x1f',
    "\U0001f355",
    "\uff5e",
    "e\u0301",
    "\u00e9",
    7,
    True,
    [1, "a"],
    {"a": None},
]
EDGE_CASE_STRUCTURES = [None, "text", 3, [], {}, [[]], False, '{"status": "CLOSED"}']
ADDRESSES = [
    *(
        "Elm Road 12, flat 3",
        "elm road 12,  flat 3 ",
        "Elm Raod 12, flat 3",
        "Elm Rad 12 flat 3",
        "Em Rad 12 flt 3",
    ),
    *(
        "Elm Road 12, flat 4",
        "Elm Road 1, flat 23",
        "Caf\u00e9 Lane 5",
        "Cafe\u0301 Lane 5",
        "CAFE LANE 5",
        "The Mill",
        "The Mall",
    ),
    *("the\tmill", " ", "5", "a5", "\U0001f355\U0001f355 7", " 7"),
]


class EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.users = [f"u{index}" for index in range(14)]
        self.restaurants = [f"r{index}" for index in range(7)]
        self.products = [f"p{index}" for index in range(16)]
        self.couriers = [f"c{index}" for index in range(7)]
        self.orders = {f"o{index}": self.moment() for index in range(150)}

    def chance(self, probability):
        return self.random.random() < probability

    def either(self, default, alternatives, probability=0.06):
        return self.random.choice(alternatives) if self.chance(probability) else default

    def key(self, keys):
        return self.either(
            self.random.choice(list(keys)), [*EDGE_CASE_TEXTS, "unknown"]
        )

    def moment(self):
        micros = self.either(0, [499_999, 500_000, 250_000], 0.3)
        return self.random.choice(BOUNDARY_DATES) + timedelta(
            minutes=30 * self.random.randrange(50), microseconds=micros
        )

    def near_cursor(self):
        offset = self.random.choice(
            [-3600, -0.5, 0, 0.25, 0.5, 0.75, 1, 1.5, 2, 2.5, 7, 7200, 7200.5, 86400.5]
        )
        return CURSOR + timedelta(seconds=offset)

    def time_text(self, ts, extended_json=False):
        if extended_json and self.chance(0.9):
            return {
                "$date": ts.isoformat(
                    timespec=self.random.choice(["seconds", "milliseconds"])
                )
                + "Z"
            }
        return self.either(
            ts.isoformat(self.either(" ", ["T"], 0.2))
            + self.either("", ["Z", "+03:00"]),
            EDGE_CASE_TIMESTAMPS,
        )

    def number(self, *typical_values):
        return self.either(self.random.choice(typical_values), EDGE_CASE_NUMBERS, 0.09)

    def array(self, elements):
        return self.either(
            [self.either(element, EDGE_CASE_STRUCTURES, 0.04) for element in elements],
            EDGE_CASE_STRUCTURES,
            0.04,
        )

    def record(self, **fields):
        sampled_fields = [
            (self.either(name, [name.upper()], 0.005), value)
            for name, value in fields.items()
            if self.chance(0.99)
        ]
        self.random.shuffle(sampled_fields)
        return dict(sampled_fields)

    def text(self, value, damage=0.05):
        separators = self.random.choice([(",", ":"), (", ", ": "), (" ,\n", " : ")])
        payload = json.dumps(
            value, separators=separators, ensure_ascii=self.chance(0.5)
        )
        payload = re.sub(r'"@(.*?)@"', r"\1", payload)
        malformed = [
            payload[: len(payload) // 2],
            payload + "}",
            payload + " x",
            payload * 2,
            f"{payload},{payload}",
        ]
        return self.either(
            payload,
            [
                *malformed,
                f"[{payload}]",
                f" {payload}\n",
                "",
                "null",
                "{}",
                "{'a': 1}",
                '{"a": NaN}',
            ],
            damage,
        )

    def wrapped(self, key, extended_json):
        return {"$oid": key} if extended_json and isinstance(key, str) else key

    def user(self, key, extended_json=False):
        object_id = self.wrapped(self.either(key, self.users), extended_json)
        return self.record(
            _id=object_id,
            login=self.either(f"login-{key}", EDGE_CASE_TEXTS),
            name=self.either("Ёлка", EDGE_CASE_TEXTS, 0.4),
        )

    def restaurant(self, key, extended_json=False):
        start = 2 * int(key[1:])
        products = self.random.choices((self.products * 2)[start : start + 4], k=5)
        menu = [
            self.record(
                _id=self.wrapped(self.key([product]), extended_json),
                name=self.key("ab"),
                price=self.number(100, 249.5),
            )
            for product in products
        ]
        object_id = self.wrapped(self.either(key, self.restaurants), extended_json)
        return self.record(
            _id=object_id,
            name=self.key(["Mill", "Mill", "Dock"]),
            menu=self.array(menu),
        )

    def order(self, key, extended_json=False):
        final_ts = self.orders[key] + timedelta(
            hours=self.either(0, [1, 30], 0.3 if extended_json else 0)
        )
        final_status = self.either(
            "CLOSED", ["CANCELLED", "closed", "COOKING", "OPEN", None], 0.3
        )
        minute_offsets = sorted(
            self.random.choices([0, 5, 20, 45, 120, 121, 300], k=3), reverse=True
        )
        statuses = [
            self.record(
                status=status,
                dttm=self.time_text(
                    final_ts - timedelta(minutes=offset), extended_json
                ),
            )
            for status, offset in zip(
                ["OPEN", "COOKING", "DELIVERING", final_status],
                [*minute_offsets, 0],
                strict=True,
            )
        ]
        return self.record(
            _id=self.wrapped(
                self.either(key, [*EDGE_CASE_TEXTS, "o1", "o2", "o3"]), extended_json
            ),
            date=self.time_text(self.either(final_ts, [self.moment()]), extended_json),
            cost=self.number(100, 249.5, 499),
            user=self.either(
                {"id": self.wrapped(self.key(self.users), extended_json)},
                EDGE_CASE_STRUCTURES,
                0.03,
            ),
            restaurant=self.either(
                {"id": self.wrapped(self.key(self.restaurants), extended_json)},
                EDGE_CASE_STRUCTURES,
                0.03,
            ),
            statuses=self.array(
                self.either(statuses, [statuses[::-1], statuses[:2], statuses * 2], 0.2)
            ),
            **self.either(
                {},
                [
                    {
                        "\U0001f355": "@1.50@",
                        "\uff5e": {"$date": "later"},
                        "x": {"$oid": "a", "b": "@1e-7@"},
                    }
                ],
                0.2,
            ),
        )

    def courier(self):
        return self.record(_id=self.key(self.couriers), name=self.key(["Ada", "Bo"]))

    def delivery(self):
        return self.record(
            delivery_id=self.either(
                f"d{self.random.randrange(170)}",
                [*EDGE_CASE_TEXTS, None, "x" * 50, "x" * 51],
                0.1,
            ),
            order_id=self.key(self.orders),
            courier_id=self.key(self.couriers),
            address=(
                self.key(ADDRESSES)
                if self.chance(0.25)
                else f"Long Street {self.random.randrange(900)}"
            ),
            delivery_ts=self.time_text(self.moment()),
            sum=self.number(100, 249.5, 499, 2000, 2143, 5000),
            rate=self.number(1, 3.99, 4, 4.49, 4.5, 4.89, 4.9, 5),
            tip_sum=self.number(0, 7, 10.5),
        )

    def line(self):
        return self.record(
            product_id=self.key(self.products + self.products[2:7] * 5),
            price=self.number(100, 249.5, 33.335),
            quantity=self.number(1, 1, 2, 3),
            bonus_payment=self.number(0, 0, 0, 5, 100),
            bonus_grant=self.number(0, 4.25, 30),
        )

    def event(self, event_id):
        order_key = self.random.choice(list(self.orders))
        event_type = self.either(
            "bonus_transaction",
            ["user_rank", "user_rank", "user_notice", "BONUS_TRANSACTION"],
            0.3,
        )
        lines = self.array([self.line() for _ in range(self.random.randrange(5))])
        payload = self.record(
            user_id=self.number(1, 2, 3, 4, 99),
            rank_id=self.number(1, 2, 4, 9),
            order_id=self.key([order_key]),
            product_payments=self.text(lines) if self.chance(0.1) else lines,
        )
        event_ts = self.orders[order_key] + timedelta(
            seconds=self.random.choice([0, 0, 60, 1800, -1800, 1800.000001, 90000])
        )
        return {
            "id": event_id,
            "event_ts": event_ts,
            "event_type": event_type,
            "event_value": self.text(payload),
        }

    def ids(self, count, first_id=1):
        return self.random.sample(range(first_id, first_id + count * 3 // 2), count)

    def documents(self, keys, factory, first_id=1):
        return [
            {
                "id": row_id,
                "object_id": key,
                "object_value": self.text(factory(key)),
                "update_ts": self.moment(),
            }
            for row_id, key in zip(self.ids(len(keys), first_id), keys, strict=True)
        ]

    def records(self, values, timestamps):
        return [
            {
                "id": row_id,
                "data": self.text(value),
                "update_ts": self.random.choice(timestamps),
            }
            for row_id, value in zip(self.ids(len(values)), values, strict=True)
        ]

    def with_repeats(self, rows):
        rows_with_duplicates = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def feed(self):
        collections = [
            ("users", self.users, self.user, 20),
            ("restaurants", self.restaurants, self.restaurant, 25),
            ("orders", list(self.orders), self.order, 150),
            ("Orders", list(self.orders), self.order, 3),
        ]
        return [
            {
                "object_id": key,
                "collection_name": name,
                "update_ts": self.either(
                    self.near_cursor(), [None, self.moment(), self.moment()], 0.3
                ),
                "document": self.text(factory(key, extended_json=True)),
            }
            for name, keys, factory, count in collections
            for key in self.random.choices(keys, k=count)
        ]

    def outbox(self, first_id):
        events = [
            self.event(first_id + self.random.randrange(200, 480)) for _ in range(160)
        ]
        return [
            {
                name: value if name == "id" else self.either(value, [None], 0.03)
                for name, value in event.items()
            }
            | {"read_ts": self.random.choice(BOUNDARY_DATES[:2])}
            for event in events
        ]

    def pages(self, resource, existing_records, factory):
        def generate_item():
            reformatted_record = {
                name: f"@{value}.0@" if value in (100, 5) else value
                for name, value in self.random.choice(existing_records).items()
            }
            return self.either(
                reformatted_record if self.chance(0.5) else factory(),
                EDGE_CASE_STRUCTURES,
            )

        return [
            {
                "run_id": run_id,
                "resource": resource,
                "page_offset": offset,
                "fetched_at": self.random.choice(
                    [*BOUNDARY_DATES[2:], CURSOR + timedelta(microseconds=1)]
                ),
                "status_code": self.either(200, [None, 206, 502]),
                "body": self.either(
                    self.text(
                        [generate_item() for _ in range(0 if offset == 150 else 6)]
                    ),
                    [None],
                ),
            }
            for run_id in range(1, 7)
            for offset in (-50, 0, 25, 50, 100, 150, 200)
            if self.chance(0.93)
        ]

    def state(self, first_event_id):
        settings = {
            "ordersystem_orders": {
                "last_loaded_ts": str(
                    CURSOR + timedelta(seconds=self.random.choice([0, 0.5]))
                )
            },
            "ordersystem_users": {
                "last_loaded_ts": self.random.choice(
                    [CURSOR.isoformat(), "never", None]
                )
            },
            "example_events": {
                "last_loaded_id": self.either(first_event_id + 300, [None, 0.5], 0.2)
            },
            "example_users": {"last_loaded_id": "1"},
            "example_ranks": {"last_loaded_id": "@1.0@"},
            "couriers": {"last_loaded_offset": 50},
        }
        return [
            {
                "id": row_id,
                "workflow_key": f"{prefix}_origin_to_stg_workflow",
                "workflow_settings": self.text(values, damage=0),
            }
            for row_id, (prefix, values) in enumerate(settings.items(), 3)
        ]


def generate_edge_case_tables(seed):
    generator = EdgeCaseGenerator(seed)
    first_event_id = 2**31 - 100
    couriers = [generator.courier() for _ in range(12)]
    deliveries = [generator.delivery() for _ in range(200)]
    events = [
        generator.event(event_id) for event_id in generator.ids(280, first_event_id)
    ]
    duplicate_events = [
        event | {"id": first_event_id + 430 + 2 * index}
        for index, event in enumerate(events[:15])
    ]
    resources = [
        ("couriers", couriers, generator.courier),
        ("deliveries", deliveries, generator.delivery),
    ]
    resources.append(("vehicles", couriers, generator.courier))
    ranks = [
        (1, "Pebble", "1.5", "100"),
        (2, "Reed", "3.33333", "9000"),
        (4, "Heron", "6", "9000"),
        (5, "Comet", "8", "20000.5"),
    ]
    return {
        "user_docs": generator.documents(generator.users[:-1], generator.user),
        "restaurant_docs": generator.documents(
            generator.restaurants[:-1], generator.restaurant
        ),
        "order_docs": generator.documents(
            list(generator.orders)[:-20], generator.order, first_id=2**31 - 50
        ),
        "courier_docs": generator.records(couriers, BOUNDARY_DATES[:2]),
        "delivery_docs": generator.records(deliveries, [*BOUNDARY_DATES, None]),
        "bonus_events": events + duplicate_events,
        "load_state": generator.state(first_event_id),
        "doc_feed": generator.with_repeats(generator.feed()),
        "outbox_feed": generator.with_repeats(generator.outbox(first_event_id)),
        "api_pages": generator.with_repeats(
            [page for resource in resources for page in generator.pages(*resource)]
        ),
        "bonus_users": [
            {"id": user_id, "order_user_id": f"u{user_id // 2 * 5}"}
            for user_id in (7, 1, 2, 3, 4, 6)
        ],
        "bonus_ranks": [
            {
                "id": rank_id,
                "name": name,
                "bonus_percent": Decimal(percent),
                "min_payment_threshold": Decimal(threshold),
            }
            for rank_id, name, percent, threshold in ranks
        ],
    }
