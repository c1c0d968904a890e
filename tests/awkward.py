"""Small random tables of edge cases: nulls, ties, duplicates, boundary values and a hot user key.

All data, including the malformed payloads, is synthetic.
"""

import json
import random
from datetime import timedelta

from pagetide.reads import bulk
from pagetide.tables import SERVING_TABLES
from tests.support import at

DOMAINS = [
    "a.example",
    "A.example",
    "a.example ",
    "b.example",
    "",
    "￮.example",
    "😀.example",
]
TITLES = [
    "",
    "x",
    "X",
    "é",
    "é",
    "😀",
    "￮",
    'say "hi"\\',
    "two\nlines",
    "a]b",
    *"ABCDEFGH",
]
# Time boundaries used by the jobs; the last falls in New York's daylight saving time gap.
BOUNDARY_TIMES = [
    "06 03:00",
    "07 00:00",
    "07 08:00",
    "07 14:00",
    "07 15:00",
    "08 00:00",
    "09 02:00",
]
OFFSET_SECONDS = [
    0,
    0,
    0,
    -1e-6,
    1e-6,
    -1,
    1,
    -30,
    30,
    59.5,
    60,
    300,
    600,
    601,
    -1800,
    1800,
    3601,
]
LATE_SECONDS = [-5, 0, 0, 1.25, 1.25, 600, 3600, 7200, 100_000]
BOUNDARY_SIZES = [-1, 0, 4095, 4096, 2**31 - 1]
HOT_USER = 5_000_000_000
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"\xff\xfe\x00",
    b"[]",
    b"42",
    b"null",
    b"{}",
    b"<html>",
]
TIME_INPUT_STRINGS = [
    *(
        None,
        "",
        "last week",
        "2025-02-30",
        " 2025-03-07",
        "2025-03-07 24:00:00",
        "2025-03-07Z",
    ),
    *(
        "2025-03-07 14:00",
        "2025-03-07\n",
        "2025-03-07",
        "2025-03-08",
        "2025-03-07 14:00:00",
    ),
    *(
        "2025-03-07T15:00:00Z",
        "2025-03-09T02:00:30",
        "1999-12-31 23:59:59",
        "9999-12-31",
    ),
]


class _RandomDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.07 else value

    def time(self):
        return at(self.choice(BOUNDARY_TIMES)) + timedelta(
            seconds=self.choice(OFFSET_SECONDS)
        )

    def event(self):
        user_id = (
            HOT_USER
            if self.random() < 0.35
            else self.choice([1, self.randrange(-1, 60)])
        )
        user_names = [f"user {user_id}"] * 12 + [
            f"user {user_id + 1}",
            f"User {user_id}",
        ]
        created = self.time()
        registered = created - timedelta(days=self.choice([-1, 0, 1, 29, 30, 365]))
        performer = {
            "user_groups": self.choice(
                [None, [], [None], ["a", "a", None], ["a", "A", ""]]
            ),
            "user_registration_dt": self.maybe(self.spelled(registered)),
            "user_edit_count": self.maybe(self.randrange(-1, 9000)),
        }
        comment = self.choice(
            ["Points to [[{}]]"] * 8 + ["[[{}]] or [[x]]", "]] [[{}", "note"]
        )
        return {
            "arrived_at": created + timedelta(seconds=self.choice(LATE_SECONDS)),
            "domain": self.maybe(self.choice(DOMAINS)),
            "user_id": self.maybe(user_id),
            "user_text": self.maybe(self.choice(user_names)),
            "user_is_bot": self.maybe(user_id % 5 == 0),
            "page_id": self.maybe(
                self.choice([0, 2**40, self.randrange(60), self.randrange(60)])
            ),
            "page_title": self.maybe(self.choice(TITLES)),
            "rev_timestamp": self.maybe(created),
            "meta": self.maybe({"id": self.maybe(f"id-{self.randrange(500)}")}),
            "page_namespace": self.maybe(self.choice([0, 0, 1])),
            "rev_len": self.maybe(self.choice([*BOUNDARY_SIZES, self.randrange(9000)])),
            "performer": self.maybe(performer),
            "page_is_redirect": self.maybe(self.random() < 0.5),
            "comment": self.maybe(comment.format(self.choice(TITLES))),
        }

    def spelled(self, time):
        ahead = time + timedelta(hours=5, minutes=30)
        behind = time - timedelta(minutes=30)
        text = time.isoformat()
        variants = [f"{ahead.isoformat()}+05:30", f"{behind.isoformat()}-00:30", text]
        return self.choice(
            [f"{text}Z"] * 8 + variants + ["2025-03-05T25:61:00Z", "unknown"]
        )

    def payload(self):
        if self.random() < 0.06:
            return self.choice(MALFORMED_PAYLOADS)
        event = self.event()
        performer = {
            name: event[name] for name in ("user_id", "user_text", "user_is_bot")
        }
        fields = {
            "$schema": self.choice(["/v1", "/v2", None]),
            "meta": self.maybe(
                {"domain": event["domain"], "offset": 2**33, "partition": 2**33}
            ),
            "performer": self.maybe({**performer, **(event["performer"] or {})}),
            "rev_timestamp": event["rev_timestamp"]
            and self.spelled(event["rev_timestamp"]),
            **{
                name: event[name]
                for name in ("page_id", "page_title", "rev_len", "comment")
            },
        }
        faults = [
            {"page_id": "12"},
            {"page_id": 2**70},
            {"rev_len": "n/a"},
            {"meta": [1]},
        ]
        fields.update(
            self.choice([*faults, {"é": {"page_id": 0}}, {"page_title": 5}, *[{}] * 30])
        )
        text = json.dumps(
            fields, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        return self.choice(
            [text[:-1], text[:40], f"{text} x", f"[{text}]", *[text] * 60]
        ).encode()

    def rising(self, count):
        """Return strictly increasing integers that start below zero, with gaps of varying size."""
        numbers = [-40]
        while len(numbers) < count:
            numbers.append(numbers[-1] + self.choice([1, 1, 1, 1, 2, 7, 70_000]))
        return numbers


def generate_edge_case_tables(seed):
    """Generate the rows of every table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    late_arrival = {"rev_timestamp": at("06 12:00"), "arrived_at": at("07 00:00")}
    events = [rng.event() for _ in range(1200)] + [
        rng.event() | late_arrival for _ in range(12)
    ]
    events.sort(key=lambda event: event["arrived_at"])
    creations = [
        {**event, "seq": seq} for event, seq in zip(events, rng.rising(len(events)))
    ]
    tables = {
        "page_creations": creations + rng.sample(creations, 60),
        "feed_records": [_feed_record(rng, seq) for seq in rng.rising(400)],
        "topic_records": _topic_records(rng),
        "read_requests": [_request(rng, request_id) for request_id in range(500)],
        "report_runs": _runs(rng),
    }
    for spec in SERVING_TABLES:
        rows = rng.sample(events, 300) + [rng.event() for _ in range(300)]
        rows_by_key = {tuple(row[name] for name in spec.key): row for row in rows}
        valid_rows = [row for key, row in rows_by_key.items() if None not in key]
        tables[spec.name] = [row for row in valid_rows if rng.random() < 0.85]
    for rows in tables.values():
        rng.shuffle(rows)
    for request_id, endpoint in enumerate(list(bulk.REPORT_ENDPOINTS) * 40, start=500):
        tables["read_requests"].append(
            {**_request(rng, request_id), "endpoint": endpoint}
        )
    tables["late_writes"] = _late_writes(rng, tables["page_time_table"])
    return tables


def _late_writes(rng, stored_pages):
    """Generate new events for 7 March and updates that null the bot flag on all 6 March pages."""
    events = (rng.event() for _ in range(200))
    writes = [
        event for event in events if (event["rev_timestamp"] or at("07")).day == 7
    ]
    earlier_pages = (page for page in stored_pages if page["rev_timestamp"].day < 7)
    writes += [page | {"user_is_bot": None} for page in earlier_pages]
    sequenced = [
        {**write, "seq": seq} for write, seq in zip(writes, rng.rising(len(writes)))
    ]
    return sequenced + rng.sample(sequenced, 10)


def _feed_record(rng, seq):
    data = rng.payload()
    return {
        "seq": seq,
        "received_at": rng.time(),
        "event": rng.choice(["message"] * 12 + ["Message", "message ", "ping", None]),
        "data": data if data is None else data.decode(errors="replace"),
    }


def _topic_records(rng):
    offsets = {
        (topic, partition): iter(rng.rising(500))
        for topic in "tu"
        for partition in (0, 1)
    }
    records = []
    for seq in rng.rising(500):
        topic, partition = rng.choice(list(offsets))
        records.append(
            {
                "seq": seq,
                "msg_value": rng.payload(),
                "msg_topic": topic,
                "msg_partition": partition,
                "msg_offset": next(offsets[topic, partition]),
                "msg_timestamp": rng.time(),
                "msg_timestamp_type": 0,
            }
        )
    return records


def _request(rng, request_id):
    endpoints = [
        bulk.PAGES_BY_USER,
        bulk.ARTICLE_COUNT,
        bulk.PAGE_BY_ID,
        *[bulk.ACTIVE_USERS] * 3,
    ]
    return {
        **rng.event(),
        "request_id": request_id,
        "requested_at": rng.time(),
        "endpoint": rng.choice([*endpoints, "get_domains", bulk.PAGE_BY_ID.upper()]),
        "domain": rng.choice([*DOMAINS, None, "%", "x' OR '1'='1"]),
        "start_time": rng.choice(TIME_INPUT_STRINGS),
        "end_time": rng.choice(TIME_INPUT_STRINGS),
    }


def _runs(rng):
    start_times = [
        at("07 01:00") + timedelta(hours=hour, seconds=rng.choice([0, 0, 40, 3599]))
        for hour in range(52)
        for _ in range(rng.choice([0, 1, 1, 2, 3]))
    ]
    runs = [(start, rng.choice([0, 0, 0, 1, None])) for start in start_times]
    runs += [(at("07 09:00"), 0), (at("07 14:59:59"), 0)]
    rng.shuffle(runs)
    return [
        {"run_id": run_id, "started_at": start, "exit_code": exit_code}
        for run_id, (start, exit_code) in enumerate(runs)
    ]
