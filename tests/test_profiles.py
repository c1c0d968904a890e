"""Tests for user profiles, covering metrics on edge-case rows and shuffle size."""

from datetime import timedelta

from pagetide.plans.activity import user_profiles
from tests.support import at, to_multiset, bytes_shuffled, write_tables

TEN_AM = at("07 10:00")


def event(seq, **overrides):
    defaults = {
        "page_id": seq,
        "domain": "a",
        "user_id": 1,
        "rev_timestamp": TEN_AM,
        "arrived_at": TEN_AM,
    }
    return {"seq": seq} | defaults | overrides


def test_username_is_shuffled_once_per_page_and_not_again_per_active_day(
    spark, tmp_path
):
    days = [TEN_AM + timedelta(days=n) for n in range(500)]

    def measure_shuffle_bytes(username):
        events = [
            event(seq, rev_timestamp=day, user_text=username)
            for seq, day in enumerate(days)
        ]
        data_dir = write_tables(tmp_path / str(len(username)), page_creations=events)
        return bytes_shuffled(lambda: user_profiles(spark, data_dir))

    shuffled_name_count = (
        measure_shuffle_bytes("n" * 80) - measure_shuffle_bytes("")
    ) / 80
    assert len(days) <= shuffled_name_count < 1.1 * len(days)


def test_main_domain_ties_are_broken_by_code_point_order(spark, tmp_path):
    # The third pair would sort in the opposite order in UTF-16.
    domains_by_user = {
        1: ["a", "B"],
        2: ["a", ""],
        3: ["😀", "～"],
        4: ["é", "z"],
        5: ["a", "b", "b"],
    }
    user_domain_pairs = [
        (user_id, domain)
        for user_id, domains in domains_by_user.items()
        for domain in domains
    ]
    events = [
        event(seq, user_id=user_id, domain=domain)
        for seq, (user_id, domain) in enumerate(user_domain_pairs)
    ]
    profiles_df = user_profiles(
        spark, write_tables(tmp_path, files=3, page_creations=events)
    )
    main_domains = dict(profiles_df.select("user_id", "main_domain").collect())
    assert main_domains == {1: "B", 2: "", 3: "～", 4: "z", 5: "b"}


def test_page_is_counted_once_and_only_if_latest_event_has_user_and_timestamp(
    spark, tmp_path
):
    events = [
        *[event(1)] * 2,
        event(2, page_id=None, user_text="No id"),
        event(3, domain=None, user_text="No domain"),
        event(4, user_text="Replaced", user_is_bot=True),
        event(5, page_id=4, user_id=None),
        event(6, user_id=2),
        event(7, page_id=6, user_id=2, rev_timestamp=None),
        event(8),
        event(9, page_id=8, user_id=3, user_text="", user_is_bot=True),
    ]
    assert to_multiset(
        user_profiles(spark, write_tables(tmp_path, files=3, page_creations=events))
    ) == to_multiset(
        [
            (1, None, 1, 1, 1, TEN_AM, TEN_AM, False, "a"),
            (3, "", 1, 1, 1, TEN_AM, TEN_AM, True, "a"),
        ]
    )
