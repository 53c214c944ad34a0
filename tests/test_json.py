"""The JSON texts here, many of them corrupt on purpose, are made up for the tests."""

import json
import math
import random

from pyspark.sql.functions import array_distinct, col, sort_array

from tests.samples import ITEM, NOTE, column, rows
from vecspark.functions.json_objects import parse_object_keys, to_json_object
from vecspark.sources.json_records import (
    LINE_OUTCOMES_TABLE,
    REJECTED_LINES_TABLE,
    ingest_lines,
    parse_objects,
    read_lines,
)
from vecspark.sources.store import Store


def make_texts_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "place int, text string")


def parse_strict_keys(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return sorted(parsed) if isinstance(parsed, dict) else None


def test_parse_object_keys_matches_python_json_on_fuzzed_input(spark):
    valid_json = (
        '{"a": [1, -2.5e3, null], "b": {"c": true, "c": "x\\n\\u00e9"}, "d": "y"}'
    )
    fragments = [
        *"{}[],:\"\\ \t\n\r0-+.eE/'x",
        "",
        "",
        "NaN",
        "Infinity",
        "null",
        "{}",
        "]}",
        "\x00",
        "\ufeff",
        "\xa0",
    ]
    rng = random.Random(0)
    texts = [
        valid_json,
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        f" {valid_json}\n",
        valid_json + "]}",
    ]
    for _ in range(6000):
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.choice([0, 1, 1, 4]) :]
            )
        texts.append(text)
    keys_col = sort_array(array_distinct(parse_object_keys(col("text"))))
    actual_keys = column(
        make_texts_df(spark, texts).withColumn("keys", keys_col), "keys", "place"
    )
    assert [
        (text, keys)
        for text, keys in zip(texts, actual_keys)
        if keys != parse_strict_keys(text)
    ] == []


def test_parse_objects_validates_values_against_schema(spark):
    cases = {
        '{"label": "a", "size": 41.0, "place": [1, null]}': (
            None,
            "a",
            41,
            [1.0, None],
        ),
        '{"place": null, "size": 4.1e1, "\\u006cabel": null}': (None, None, 41, None),
        '{"label": 7, "label": "b", "size": 9007199254740993, "place": []}': (
            None,
            "b",
            9007199254740993,
            [],
        ),
        '{"label": "a", "label": 7, "size": 1, "place": []}': "wrong_type",
        '{"label": "a", "size": "41", "place": []}': "wrong_type",
        '{"label": "a", "size": true, "place": []}': "wrong_type",
        '{"label": "a", "size": 41.5, "place": []}': "wrong_type",
        '{"label": "a", "size": 1e30, "place": []}': "wrong_type",
        '{"label": "a", "size": 1, "place": [1, "2"]}': "wrong_type",
        '{"label": "a", "size": 1, "place": [[1]]}': "wrong_type",
        '{"label": {"x": 1, "x": 2}, "size": 1, "place": []}': "wrong_type",
        '{"label": "a", "Size": 1, "place": []}': "wrong_fields",
        "{}": "wrong_fields",
        "null": "malformed",
        None: "malformed",
    }
    parsed = parse_objects(make_texts_df(spark, cases), "text", ITEM.fields).collect()
    assert {
        row["_source"].text: row["_fault"] or tuple(row)[1:] for row in parsed
    } == cases


def test_to_json_object_writes_strict_json_and_preserves_special_characters(spark):
    text = 'q"\\\n \x00\U0001f331'
    values = [
        (1, text, math.nan, True),
        (2, None, -math.inf, None),
        (3, "", 1e-7, False),
    ]
    notes_df = spark.createDataFrame(values, NOTE.schema)
    assert [
        json.loads(json_text)
        for json_text in column(
            notes_df.withColumn("out", to_json_object(NOTE.fields)), "out", "record_id"
        )
    ] == [
        {"text": text, "weight": None, "done": True},
        {"text": None, "weight": None, "done": None},
        {"text": "", "weight": 1e-7, "done": False},
    ]


def test_ingest_lines_preserves_order_and_is_idempotent(spark, tmp_path):
    def make_json_line(text):
        return json.dumps({"text": text, "weight": 1, "done": False})

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.json").write_text(f"{make_json_line('a')}\n{{cut\n")
    (tmp_path / "in" / "2.json").write_text("\n".join(map(make_json_line, "bcd")))
    store = Store(spark, str(tmp_path / "store"))
    store.register(NOTE)
    for _ in range(2):
        ingest_lines(store, read_lines(spark, str(tmp_path / "in"), "Note"))
    assert rows(store.records("Note"), "record_id", "text") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, "d"),
    ]
    assert rows(store.side_table(REJECTED_LINES_TABLE)) == [
        (2, "Note", "{cut", "malformed")
    ]
    assert column(store.side_table(LINE_OUTCOMES_TABLE), "record_id", "line_no") == [
        1,
        None,
        2,
        3,
        4,
    ]
