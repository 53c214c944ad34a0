"""Small synthetic corpora and helpers for the tests."""

import random
import re
import string
from collections import Counter

from pyspark.sql.functions import lit

from tests.samples import get_physical_plan

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that collide with the operators' internal columns or require quoting.
PASSTHROUGH_COLUMNS = [
    "row",
    "_row",
    "_found",
    "_salt",
    "members",
    "value",
    "name",
    "group",
    "hash",
    "count",
    "a.b",
    "Node",
]


def generate_text(seed, length, vocab_size=3000):
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(length))


def replace_words(text, *positions, mark="x"):
    words = text.split(" ")
    for position in positions:
        words[position] = f"{mark}{position}"
    return " ".join(words)


LONG_TEXT = generate_text("long", 30_000)

EDGE_CASE_ROWS = [
    (-7, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "One"),
    (904, "ONE"),
    (905, "Äpfel äpfel ä \U0001f331\x00 <s> </s> <|endoftext|>▁ ▁x  中文  y "),
    (906, LONG_TEXT),
    (907, LONG_TEXT + " more"),
    (None, generate_text("no id", 40)),
    (None, None),
    (908, generate_text("twice", 40)),
    (908, generate_text("twice", 40)),
    (909, generate_text("first of two", 40)),
    (909, generate_text("second of two", 40)),
    (1 << 62, generate_text("no id", 40)),
]


def documents(spark, rows, clashing=()):
    """Build a DataFrame from (id, text) or (id, text, source) rows, with extra columns to expose name collisions."""
    padded_rows = [(*row, None)[:3] for row in rows]
    df = (
        spark.createDataFrame(padded_rows, "doc_id long, text string, source string")
        .coalesce(3)
        .checkpoint()
    )
    return df.withColumns(
        {name: lit("untouched") for name in [*PASSTHROUGH_COLUMNS, *clashing]}
    )


def collect_result_rows(df, *columns):
    """Collect the given columns as a multiset of tuples, asserting that the passthrough columns are unchanged."""
    rows = df.collect()
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert all(row[name] == "untouched" for row in rows for name in PASSTHROUGH_COLUMNS)
    return Counter(tuple(row[name] for name in columns) for row in rows)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def build_expected_dedup_rows(groups):
    """Return the expected multiset of (id, smallest id, group size, kept) rows for groups of duplicate ids."""
    sorted_groups = [
        sorted(ids, key=lambda doc_id: (doc_id is None, doc_id)) for ids in groups
    ]
    return Counter(
        (doc_id, ids[0], len(ids), idx == 0)
        for ids in sorted_groups
        for idx, doc_id in enumerate(ids)
    )


def capture_plans(monkeypatch, df_class):
    """Return a list that collects the physical plan of every DataFrame subsequently written or checkpointed."""
    plans = []
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or original_write(df)),
    )
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    return plans
