"""Detect license statements with ordered pattern rules.

Texts are tokenized into words, so matching ignores case, punctuation and line breaks. A rule's regular expression
runs only on texts that contain its keyword. Overlapping matches are then resolved by two criteria:

* priority: a match that overlaps a higher-priority match is suppressed;
* containment: a match contained in another of the same priority is suppressed. For identical spans, the earlier
  rule takes precedence.

The texts are scanned once and never shuffled, and only DataFrame functions are used.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    from_json,
    inline,
    inline_outer,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from vecspark.llm.documents import bind_once, row_key, text_or_empty
from vecspark.llm.license_rules import RULES, LicenseRule

# After lowercasing A-Z, a word is a run of digits, a-z and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# This character never appears in a word, so it can safely delimit matches.
_MARKER = "#"

_DOCUMENT_KEY = ["row", "serial"]


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Detect licenses and return ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` per input row.

    ``detections`` lists all matches by position, each with ``first_word`` and ``last_word`` (zero-based), the ``rule``
    index, ``label``, ``confidence``, ``base`` and ``suppressed``. ``labels`` holds the sorted distinct labels of
    matches that are unsuppressed or come from a base rule. ``score`` is the highest confidence among unsuppressed
    labelled matches, or 0 if there are none.

    Null and empty texts have no words or detections, and long texts are not truncated. Null IDs and duplicate rows
    each produce their own output row. Empty input gives an empty result. Other columns are ignored.
    """
    rules_array = _rules_to_array(rules)
    rule = rules_array[col("rule")]
    matches_df = _matches(
        docs, rules_array, sorted({rule.keyword for rule in rules})
    ).withColumn("priority", rule["priority"])
    resolved_df = matches_df.withColumn(
        "suppressed", _is_suppressed({rule.priority for rule in rules})
    )
    rule_cols = [rule[name].alias(name) for name in ("label", "confidence", "base")]
    detection = when(
        col("rule").isNotNull(),
        struct("first_word", "last_word", "rule", *rule_cols, "suppressed"),
    )
    detections_df = resolved_df.groupBy(*_DOCUMENT_KEY, "n_words").agg(
        sort_array(collect_list(detection)).alias("detections")
    )

    labelled = F.filter("detections", lambda match: match["label"].isNotNull())
    reported = F.filter(labelled, lambda match: match["base"] | ~match["suppressed"])
    unsuppressed = F.filter(labelled, lambda match: ~match["suppressed"])
    labels = array_sort(array_distinct(reported["label"])).alias("labels")
    score = coalesce(array_max(unsuppressed["confidence"]), lit(0.0)).alias("score")
    return detections_df.select("row.doc_id", "n_words", "detections", labels, score)


def _rules_to_array(rules: Sequence[LicenseRule]) -> Column:
    """Convert the rules to a constant array column. Each match includes the space before each of its words."""
    rows = [
        rule._asdict() | {"rule": n, "pattern": f" (?:{rule.pattern})(?= )"}
        for n, rule in enumerate(rules)
    ]
    fields = "rule int, label string, keyword string, pattern string, priority int, confidence double, base boolean"
    return from_json(lit(json.dumps(rows)), f"array<struct<{fields}>>")


def _matches(docs: DataFrame, rules_array: Column, keywords: list[str]) -> DataFrame:
    """Return one row per match, or a single row with a null ``rule`` for a document with no matches."""

    def count_spaces(segment: Column) -> Column:
        return octet_length(segment) - octet_length(replace(segment, lit(" ")))

    def apply_rules(text: Column, keyword_hits: Column) -> Column:
        """Return the word counts of the alternating unmatched and matched segments for each matching rule."""

        def count_segment_words(rule: Column) -> Column:
            segments = split(
                regexp_replace(text, rule["pattern"], f"{_MARKER}$0{_MARKER}"), _MARKER
            )
            return bind_once(
                segments,
                lambda parts: when(size(parts) > 1, transform(parts, count_spaces)),
            )

        candidates = F.filter(
            rules_array, lambda rule: array_contains(keyword_hits, rule["keyword"])
        )
        results = transform(
            candidates,
            lambda rule: struct(
                rule["rule"].alias("rule"), count_segment_words(rule).alias("pieces")
            ),
        )
        return F.filter(results, lambda result: result["pieces"].isNotNull())

    def scan_words(words: Column) -> Column:
        def match_candidates(keyword_hits: Column) -> Column:
            normalized_text = concat(lit(" "), concat_ws(" ", words), lit(" "))
            return when(
                size(keyword_hits) > 0,
                bind_once(
                    normalized_text, lambda text: apply_rules(text, keyword_hits)
                ),
            )

        keyword_hits = array_intersect(words, split(lit(" ".join(keywords)), " "))
        return array(
            struct(
                size(words).cast("long").alias("n_words"),
                bind_once(keyword_hits, match_candidates).alias("found"),
            )
        )

    words = regexp_extract_all(
        translate(text_or_empty(), _UPPER_CASE, _UPPER_CASE.lower()),
        lit(_WORD_PATTERN),
        0,
    )
    scanned_df = docs.select(
        row_key().alias("row"), inline(bind_once(words, scan_words))
    )
    # The serial ID distinguishes duplicate rows. It is not in the repartition key, so task retries cannot mix up rows.
    per_rule_df = scanned_df.withColumn("serial", monotonically_increasing_id()).select(
        "*", inline_outer("found")
    )
    segments_df = per_rule_df.select(
        *_DOCUMENT_KEY,
        "n_words",
        "rule",
        posexplode_outer("pieces").alias("place", "length"),
    )
    end = F.sum("length").over(
        Window.partitionBy(*_DOCUMENT_KEY, "rule").orderBy("place")
    )
    spans_df = segments_df.repartition("row").withColumns(
        {"first_word": end - col("length"), "last_word": end - 1}
    )
    return spans_df.filter(col("rule").isNull() | (col("place") % 2 == 1))


def _is_suppressed(priorities: set[int]) -> Column:
    """Flag suppressed matches, using forward and backward windows to track each document's span bounds by priority."""
    priority = col("priority")
    first = col("first_word")
    last = col("last_word")
    window = Window.partitionBy(*_DOCUMENT_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    forward = window.orderBy(first, last.desc(), "rule")
    backward = window.orderBy(first.desc(), last, desc("rule"))
    suppressed = lit(False)
    for level in sorted(priorities):
        is_contained = F.max(when(priority == level, last)).over(forward) >= last
        overlaps_higher_left = (
            F.max(when(priority > level, last)).over(forward) >= first
        )
        overlaps_higher_right = (
            F.min(when(priority > level, first)).over(backward) <= last
        )
        suppressed |= (priority == level) & (
            is_contained | overlaps_higher_left | overlaps_higher_right
        )
    return coalesce(suppressed, lit(False))
