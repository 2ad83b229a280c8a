"""Small random datasets biased toward edge cases: hot keys, ties, nulls and boundary values.

All data is synthetic, including the deliberately corrupted text and the model replies.
"""

import itertools
import json
import math
import random
from decimal import Decimal

from tests import support
from tests.support import at, iso_timestamp

DAY = 86_400
TOPICS = (support.PYTHON_TOPIC, support.PHP_TOPIC)
TEXTS = (None, "", " ", "a", "A", "～", "\U0001f600" * 30, 'quo"te\\')


class _DataGenerator(random.Random):
    def pick(self, *choices):
        return self.choice(choices)

    def hot(self, num_keys: int) -> int:
        return 7 if self.random() < 1 / 3 else self.randrange(num_keys)

    def moment(self) -> float:
        """Return a random offset from noon in seconds, on or near a minute, hour or day boundary."""
        day_offset = self.pick(-10, -5, 0, 0, 0, 2, 9) * DAY
        return (
            day_offset
            + self.pick(0, 60, 420, 600, 1800, 3600, DAY / 2)
            + self.pick(0, 0, 0, -0.001, 0.001, 10)
        )

    def positions(self):
        """Generate increasing Kafka offsets with gaps of varying size."""
        return itertools.accumulate(
            self.pick(1, 1, 1, 2, 63, 64, 70_000) for _ in itertools.count()
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        return self.sample(rows, len(rows))

    def event_fields(self) -> dict:
        payloads = {
            "user.activity": {
                "action": self.pick("login", "search", "view", "checkout", None),
                "ip": self.pick(None, "", f"192.0.2.{self.randrange(200)}"),
            },
            "order.checkout": {
                "customer_id": self.pick("7", "007", "3", "x", None),
                "amount": self.pick(
                    "10", "10.00", "-0.5", "1.005", "9999999999.99", None
                ),
                "currency": self.pick("USD", "usd", None),
            },
            "system.log": {
                "level": self.pick("ERROR", "ERROR", "INFO", None),
                "component": self.pick(*TEXTS[:4]),
            },
            "application.metric": {
                "metric": self.pick("depth", None),
                "value": self.pick(
                    "1", "-0", "2.5", "-3.000001", "999999999999.5", "NaN", " 1", None
                ),
            },
            None: self.pick(None, {}, {"\U0001f600": "1", "～": None}),
        }
        event_type = self.pick("user.activity", "user.activity", *payloads)
        return {
            "event_id": support.make_uuid(self.hot(900)),
            "event_type": event_type,
            "producer": self.pick(
                "python-generator", "php-generator", self.pick(*TEXTS)
            ),
            "correlation_id": self.pick(
                support.make_uuid(self.hot(50)), self.pick(*TEXTS)
            ),
            "partition_key": self.pick(str(self.hot(12)), self.pick(*TEXTS)),
            "payload": payloads[event_type],
        }

    def spoiled(self, value: dict):
        text = json.dumps(
            value, separators=(",", ":"), ensure_ascii=self.pick(True, False)
        )
        return (
            text
            if self.random() < 0.95
            else self.pick(None, text[:-1], f"[{text}]", text + "}")
        )

    def event_records(self):
        for offset in itertools.islice(self.positions(), 900):
            seconds = self.moment()
            ingested_at = self.pick(
                iso_timestamp(self.moment()), iso_timestamp(seconds), None, "soon"
            )
            value = support.make_event(
                seconds=seconds, ingested_at=ingested_at, **self.event_fields()
            )
            topic = self.pick(*TOPICS, *TOPICS, "app.php.events.v1.retry")
            yield support.make_kafka_record(
                offset, self.spoiled(value), self.randrange(2), topic, self.moment()
            )

    def event_history(self):
        for offset in itertools.islice(self.positions(), 900):
            seconds = self.moment() + self.pick(0, 0, 0.0004)
            ingested_at = self.pick(
                None, at(seconds + self.pick(0, 0.0017, -0.0017, 5))
            )
            kafka_fields = {
                "source_topic": self.pick(*TOPICS),
                "kafka_partition": self.randrange(2),
            }
            yield support.make_history_row(
                offset,
                seconds=seconds,
                ingested_at=ingested_at,
                **kafka_fields,
                **self.event_fields(),
            )

    def order(self) -> dict:
        status = self.pick("created", "paid", "paid " * 9, None)
        amount = self.pick("10.00", 10, "-0.005", "12,50", None)
        return support.order(
            self.hot(40), self.pick(7, "7", 3, 39, 99, None), status, amount
        )

    def customer(self) -> dict:
        email = self.pick("a@example.test", "A@example.test", None)
        return support.customer(
            self.hot(40),
            self.pick("active", "active", "", None),
            email=email,
            full_name="Zoë",
        )

    def change_records(self, make_row, topic: str):
        for offset in itertools.islice(self.positions(), 400):
            after = make_row()
            before = self.pick(
                None, {}, after, make_row(), make_row() | {"id": after["id"]}
            )
            value = support.change(
                self.pick(*"rccuuuudU"), before, after, self.moment()
            )
            value["source"] = self.pick(None, *[value["source"]] * 9)
            yield support.make_kafka_record(
                offset, self.spoiled(value), self.randrange(3), topic, self.moment()
            )

    def metric_samples(self):
        counters = (
            "kafka_topic_partition_current_offset",
            "kafka_consumergroup_current_offset",
        )
        for metric, series in itertools.product(("up", *counters), range(6)):
            labels = {
                "job": self.pick("j", None),
                "instance": f"i{series % 4}",
                "topic": self.pick("t", "t", None),
            }
            labels |= {
                "partition": str(series % 2),
                "consumergroup": self.pick("g", "h", None),
            }
            seconds, value = -1500.0, 0.0
            for _ in range(60):
                seconds += self.pick(0, 0.000001, 1.5, 15, 15, 15, 16.5, 285, 300, 315)
                value = (
                    self.pick(0, 1, 1, 0.5)
                    if metric == "up"
                    else self.pick(value, value + 10, value + 99, 3, -2)
                )
                sample = (
                    self.pick(None, math.nan, math.inf)
                    if self.random() < 0.1
                    else value
                )
                yield (
                    metric,
                    self.sample(list(labels.items()), len(labels)),
                    at(seconds),
                    sample,
                )

    def workspace_files(self):
        fragments = [
            b"alpha ",
            b"Beta_",
            b"gamma\r\n",
            b"\r",
            b"\xff",
            b"\xf0\x9f",
            "\U0001f600 ".encode(),
            b" " * 900,
        ]
        folders = (
            "docs/",
            "docs/a/b/",
            "dbt/models/",
            "dbt/models/x/",
            "quality/",
            "quality/x/",
            "Docs/",
        )
        for index, (folder, extension) in enumerate(
            itertools.product(folders, (".md", ".sql", ".sql", ".yml"))
        ):
            dbt_refs = f"{{{{ ref('m{self.randrange(6)}') }}}}{{{{ref(\"m{self.randrange(6)}\")}}}}".encode()
            content = b"".join(
                self.choices(
                    [*fragments, dbt_refs],
                    [90, 90, 1, 1, 3, 3, 9, 1, 5],
                    k=self.pick(0, 9, 1200),
                )
            )
            yield (f"{folder}m{index % 6}{extension}", content, at(self.moment()))

    def vector(self, shared: list[float]):
        sampled = [self.gauss() for _ in shared]
        return self.pick(
            sampled,
            sampled,
            sampled,
            shared,
            shared,
            self.pick(None, [0.0] * 64, [1.0], [math.nan] * 64),
        )

    def statement(self):
        tokens = (
            "select",
            "WITH",
            "1",
            "set",
            "offset",
            "éset",
            "set²",
            ";",
            "--",
            "\xa0",
        )
        tokens += ("limit", "limit\n5", "_limit 5")
        return self.pick(
            None,
            " ".join(
                ["Select"] * self.pick(0, 1, 1)
                + self.choices(tokens, k=self.randrange(4))
            ),
        )

    def request(self, request_id: int) -> tuple:
        sql = self.pick(
            self.statement(),
            self.statement(),
            self.pick(0, 0.0, 1, False, True, "", [], {}, ["select 1"]),
        )
        reply = self.spoiled({"answer": self.pick("", "yes", None, 5), "sql": sql})
        return (
            request_id,
            at(),
            self.pick("sql", "ask"),
            self.pick(None, self.hot(40)),
            self.statement(),
            reply,
        )


def generate_adversarial_datasets(seed: int) -> dict[str, list]:
    gen = _DataGenerator(seed)
    shared_vector = [gen.gauss() for _ in range(64)]
    question_texts = (
        None,
        "ab",
        "\U0001f600" * 3,
        "ALPHA beta?",
        "gamma gamma alpha",
        "x" * 2001,
    )
    return {
        "event_records": gen.with_copies(list(gen.event_records())),
        "event_history": gen.with_copies(list(gen.event_history())),
        "order_records": gen.with_copies(
            list(gen.change_records(gen.order, "cdc.mysql.inventory.orders"))
        ),
        "customer_records": gen.with_copies(
            list(gen.change_records(gen.customer, "cdc.postgres.public.customers"))
        ),
        "source_orders": [
            (n, gen.hot(45), "paid", Decimal(10), at(gen.moment()), at())
            for n in range(5, 200)
        ],
        "source_customers": [
            (n, "a@example.test", "Zoë", "active", at(), at()) for n in range(5, 45)
        ],
        "metric_samples": gen.with_copies(list(gen.metric_samples())),
        "workspace_files": list(gen.workspace_files()),
        "stored_chunks": [
            (
                f"c{n}",
                f"p{n % 9}",
                "kind",
                n,
                f"100% {n}",
                "hash",
                gen.vector(shared_vector),
            )
            for n in range(60)
        ],
        "questions": [
            (
                n,
                gen.pick(*question_texts),
                gen.pick(None, 0, 1, 12, 13),
                gen.vector(shared_vector),
            )
            for n in range(60)
        ],
        "assistant_requests": [gen.request(n) for n in range(600)],
        "word_vectors": [
            (word, [gen.gauss() for _ in range(32)])
            for word in ("alpha", "beta", "gamma", "")
        ]
        + [("ref", [math.inf] * 32), ("m", [1.0])],
    }
