"""Small test corpora and reference implementations. All text is synthetic."""

import random
import re
import string
from collections import defaultdict
from pathlib import Path

import duckdb

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "_key _finding _edit _order _part _before _rank _slot _stripe _salt _root "
    "text_hash node label size hash key count first_rank end a.b"
).split()


def generate_text(seed, num_words):
    """Generate ``num_words`` random words. Texts from different seeds share no shingles."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeiouéñtnrslm", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )
    return " ".join(words)


def replace_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words with new ones."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def edge_case_rows():
    """Return rows with nulls, blanks, duplicate rows and ids, extreme ids and very long texts."""
    return [
        (None, generate_text(901, 60)),
        (None, None),
        (900, None),
        (901, ""),
        (902, " \t\r\n"),
        (903, generate_text(902, 60)),
        (903, generate_text(902, 60)),
        (904, generate_text(903, 60)),
        (904, generate_text(904, 60)),
        (-(2**63), "one"),
        (2**63 - 1, "😀 \u00a0\x00 İ"),
        (905, generate_text(905, 200_000)),
        (906, "x" * 1_200_000),
    ]


def documents(spark, rows, num_partitions=3):
    """Build a documents DataFrame from texts or ``(doc_id, text)`` pairs."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(pairs, "doc_id long, text string").coalesce(
        num_partitions
    )


def with_colliding_columns(df):
    """Add each column in ``COLLIDING_COLUMNS``, with its own name as the value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(rows):
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def build_shingles(text, width=5):
    words = tokenize(text)
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def similar_pairs(sets, threshold=0.75):
    """Compare all pairs of sets; return Jaccard similarities >= ``threshold``, by key pair."""
    keys = sorted(key for key in sets if sets[key])
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for index, a in enumerate(keys)
        for b in keys[index + 1 :]
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold
    }


def component_roots(nodes, edges):
    neighbours, roots = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def run_sql(data_dir, statement):
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "embeddings", "pages"):
        connection.read_parquet(str(Path(data_dir) / f"{name}.parquet")).create_view(
            name
        )
    return connection.sql(statement).fetchall()
