"""Tests for payload decoding and validation. The invalid payloads are synthetic."""

import json

from pagetide.operators.decode import (
    EVENT_COLUMNS,
    decode,
    decode_and_validate,
    decode_creations,
)
from pagetide.sources.files import read_table
from tests.support import at, to_multiset, executed_plan, make_df, payload, topic_record


def make_topic_df(spark, values):
    return make_df(
        spark, "topic_records", [topic_record(*entry) for entry in enumerate(values)]
    )


def rejection_reasons(spark, values):
    validated = decode_and_validate(make_topic_df(spark, values)).orderBy("seq")
    return [row.reason for row in validated.collect()]


def test_malformed_payloads_are_rejected_and_decode_to_nulls(spark):
    valid = payload()
    values = [
        *(valid[:length] for length in range(1, len(valid))),
        *(
            valid + suffix
            for suffix in [" x", "}", "]", "]}", ",", ',"a":1', valid, f",{valid}"]
        ),
        *(" ", "null", "42", '"text"', "[]", f"[{valid}]", "<html>", b"\xff\xfe\x00"),
        *("{'page_id':1}", '{"page_id":1,}', '{"page_id":1,"x":NaN}', '{"page_id":01}'),
        *(
            '{"page_id":1,"comment":"a\nb"}',
            '{"page_id":1,"meta":{x}}',
            '{"meta":{,},"page_id":1}',
        ),
    ]
    assert set(rejection_reasons(spark, values)) == {"malformed"}
    decoded = decode(make_topic_df(spark, values)).drop("seq")
    assert to_multiset(decoded) == {(None,) * len(EVENT_COLUMNS): len(values)}


def test_bracket_injection_does_not_bypass_validation(spark):
    suffixes = [
        '],"x":[1',
        '],"closed":true} junk',
        ' \n],"closed":true}',
        '],"objects":[{}',
    ]
    assert (
        rejection_reasons(spark, [payload() + suffix for suffix in suffixes])
        == ["malformed"] * 4
    )
    assert rejection_reasons(
        spark, [payload(tags=[{"a": 1}]), payload(page_title="} ]")]
    ) == [None, None]


def test_type_mismatch_nulls_only_affected_field(spark):
    expected = {
        payload(page_id="12"): ("a.example", None, 7, False, "Title"),
        payload(page_id=2**63): ("a.example", None, 7, False, "Title"),
        payload(page_id=1.5): ("a.example", None, 7, False, "Title"),
        payload(page_id={"page_title": "Inner"}): (
            "a.example",
            None,
            7,
            False,
            "Title",
        ),
        payload(user_id="7", bot="yes"): ("a.example", 1, None, None, "Title"),
        payload(user_id=True, bot=1): ("a.example", 1, None, None, "Title"),
        payload(meta=[{"domain": "b.example"}]): (None, 1, 7, False, "Title"),
        payload(performer=""): ("a.example", 1, None, None, "Title"),
        payload(page_title={"a": [1]}, domain=5): ("5", 1, 7, False, '{"a":[1]}'),
    }
    columns = ["domain", "page_id", "user_id", "user_is_bot", "page_title"]
    rows = (
        decode(make_topic_df(spark, expected), columns)
        .orderBy("seq")
        .drop("seq")
        .collect()
    )
    assert list(map(tuple, rows)) == list(expected.values())


def test_decode_handles_whitespace_escapes_and_unknown_fields(spark):
    text = """\r\n { "closed": false, "hints": {"page_id": 0},
        "page_title": "\\u00e9 \\ud83d\\ude00",
        "performer": {"user_groups": ["b", null, "b"]}, "meta": {"offset": 5000000000},
        "rev_timestamp": "2025-03-07T12:00:00+02:00", "page_id": 3000000000 }\t"""
    event = decode(make_topic_df(spark, [text])).first()
    assert (event.page_id, event.meta_offset) == (3_000_000_000, 5_000_000_000)
    assert (event.page_title, event.user_groups) == ("é 😀", ["b", None, "b"])
    assert event.rev_timestamp == at("07 10:00")


def test_rejection_reason_is_first_failed_check(spark):
    expected = {
        None: "empty",
        "": "empty",
        "{}": "no_page_id",
        payload(domain=None, rev_timestamp="unknown"): "no_domain",
        payload(rev_timestamp="unknown", user_text=None): "no_timestamp",
        payload(user_text=None): "no_user_text",
        payload(user_id=None, user_text=None): None,
        payload(domain="", user_text="", rev_len="n/a"): None,
    }
    assert rejection_reasons(spark, expected) == list(expected.values())


def test_sample_creations_round_trip_through_json(spark, captures):
    def to_topic_record(creation):
        event = creation.asDict(recursive=True)
        event["$schema"] = event.pop("schema_uri")
        event["meta"]["domain"] = event.pop("domain")
        for name in ("user_id", "user_text", "user_is_bot"):
            event["performer"][name] = event.pop(name)
        text = json.dumps(event, default=lambda ts: f"{ts.isoformat()}Z")
        return topic_record(creation.seq, text) | {"msg_timestamp": creation.arrived_at}

    sample = read_table(spark, str(captures / "sf0.001"), "page_creations")
    creations = sample.filter("meta IS NOT NULL AND performer IS NOT NULL").collect()
    records = make_df(
        spark,
        "topic_records",
        [*map(to_topic_record, creations), topic_record(0, "[]")],
    )
    assert decode_creations(records).dtypes == sample.dtypes
    assert to_multiset(decode_creations(records)) == to_multiset(creations)


def test_payload_is_parsed_once_with_pruned_schema(spark):
    events = decode(
        make_topic_df(spark, [payload()]), ["domain", "page_id", "rev_timestamp"]
    )
    plan = executed_plan(events.filter("page_id > 0 AND rev_timestamp IS NOT NULL"))
    assert plan.count("from_json") == 1
    assert "parsedcomment" not in plan
