"""Test substring deduplication against a brute-force comparison of paragraphs and word windows."""

import random
import re
from itertools import groupby

import pytest

from pagetide.llm import linking
from pagetide.llm.plans import deduplicated_texts
from pagetide.llm.substrings import LshConfig, remove_repeats
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    replace_words,
    component_roots,
    edge_case_rows,
    generate_text,
    run_sql,
    build_shingles,
    similar_pairs,
    with_colliding_columns,
    tokenize,
)
from tests.support import to_multiset

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def removed_positions_by_brute_force(texts, width=50):
    """Return the set of character positions to remove from each text."""
    removed_positions = [set() for _ in texts]
    first_doc_by_window = {}
    paragraphs = {}
    for doc_index, text in enumerate(texts):
        spans = [match.span() for match in re.finditer(WORD_PATTERN, text)]
        words = tokenize(text)
        for start in range(len(words) - width + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + width]), doc_index
                )
                < doc_index
            ):
                removed_positions[doc_index].update(
                    range(spans[start][0], spans[start + width - 1][1])
                )
        for line in re.finditer(rf"{WORD_PATTERN}([^\n]*{WORD_PATTERN})?", text):
            paragraphs[doc_index, *line.span()] = build_shingles(line[0])
    roots = component_roots(paragraphs, similar_pairs(paragraphs))
    for (doc_index, is_duplicate), run in groupby(
        paragraphs, lambda key: (key[0], roots[key][0] < key[0])
    ):
        _, starts, ends = zip(*run)
        if (
            is_duplicate
            and len(tokenize(texts[doc_index][starts[0] : ends[-1]])) >= width
        ):
            removed_positions[doc_index].update(range(starts[0], ends[-1]))
    return removed_positions


def assert_matches_brute_force(result_df, texts):
    rows = sorted(result_df.collect(), key=lambda row: row.doc_id)
    for row, text, removed in zip(
        rows, texts, removed_positions_by_brute_force(texts), strict=True
    ):
        assert {
            position for span in row.removed_spans for position in range(*span)
        } == removed
        assert row.text == "".join(
            char for position, char in enumerate(text) if position not in removed
        )
        assert row.removed_chars == len(removed)


@pytest.fixture(scope="module")
def texts():
    paragraph = generate_text(1, 110)
    passage = generate_text(2, 51)
    short_text = generate_text(3, 49)
    corpus = [
        f"{generate_text(n, 20)}\n {replace_words(paragraph, n, n % 4)}\r\n{short_text}"
        for n in range(100, 160)
    ]
    corpus += [
        f"{generate_text(n, 150)} {passage} {generate_text(-n - 1000, 80)}"
        for n in range(200, 210)
    ]
    corpus += [
        passage.replace(" ", "\n", 30),
        passage.replace("t", "T"),
        generate_text(4, 70),
        generate_text(4, 70),
    ]
    corpus += [
        f"{generate_text(5, 60)}\n{generate_text(5, 60)}",
        short_text,
        short_text,
        *(generate_text(n, 99) for n in range(6, 20)),
    ]
    random.Random(0).shuffle(corpus)
    return corpus


@pytest.mark.parametrize("cell_sets", [linking.CELL_SETS, 2])
def test_deduplication_matches_brute_force_regardless_of_cell_size(
    spark, texts, monkeypatch, cell_sets
):
    monkeypatch.setattr(linking, "CELL_SETS", cell_sets)
    assert_matches_brute_force(remove_repeats(documents(spark, texts)), texts)


def test_removes_near_duplicate_paragraph_runs_of_at_least_fifty_words(spark):
    def make_passage(seed, last_word_count, suffix):
        """Build a passage whose variants with different suffixes share no 50-word window."""
        first = generate_text(seed, 23)
        heading = generate_text(seed + 1, 2)
        last = generate_text(seed + 2, last_word_count - 1)
        return f"{first} {suffix}\n\n{heading}\n{last} {suffix}"

    licence = generate_text(30, 30)
    notice = generate_text(31, 30)
    texts = [
        "\n".join(
            [make_passage(10, 24, "old"), make_passage(20, 23, "old"), licence, notice]
        ),
        "\n".join(["before", make_passage(10, 24, "new"), "after", licence]),
        "\n".join([generate_text(32, 9), make_passage(20, 23, "new")]),
        "\n".join([licence, "between", notice]),
    ]
    result_df = remove_repeats(documents(spark, texts))
    expected = [texts[0], f"before\n\nafter\n{licence}", *texts[2:]]
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        enumerate(expected)
    )
    assert_matches_brute_force(result_df, texts)


def test_sample_corpus_deduplication_matches_brute_force(spark, captures):
    data_dir = str(captures / "sf0.001")
    texts = [
        text
        for (text,) in run_sql(data_dir, "SELECT text FROM documents ORDER BY doc_id")
    ]
    assert_matches_brute_force(deduplicated_texts(spark, data_dir), texts)


def test_preserves_edge_case_rows_and_detects_duplicate_suffix_of_long_text(spark):
    suffix = " ".join(generate_text(905, 200_000).split()[-50:])
    extra_rows = [(1000, f"before {suffix} after"), (1001, generate_text(901, 60))]
    rows = remove_repeats(
        with_colliding_columns(documents(spark, edge_case_rows() + extra_rows))
    ).collect()
    expected = [*edge_case_rows(), (1000, "before  after"), extra_rows[1]]
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(expected)
    assert_colliding_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0.5, 0.75, 0.9])
def test_lsh_bands_are_tuned_to_target_recall(threshold):
    config = LshConfig(threshold=threshold)
    bands, rows = config.shape()
    assert bands * rows <= config.max_hashes
    band_miss_prob = 1 - threshold**rows
    assert band_miss_prob**bands <= 1 - config.recall < band_miss_prob ** (bands - 1)


def test_rejects_unachievable_recall():
    with pytest.raises(ValueError, match="more than 2 hashes"):
        LshConfig(max_hashes=2).shape()
