"""Licence statements in documents, found by ordered signature rules in Spark's own functions.

A document is reduced to its words, joined by single spaces. One pass over it looks for any rule's keyword; only
documents with one go on. There each rule whose keyword occurs is tried, and a finding that lies within another of at
least its priority is dropped. Everything happens within a row: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.license_rules import Rule, license_rules

#: What stands between words: every ASCII character but digits and letters.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_FOUND = "array<struct<start:int,after:int,label:string,priority:int>>"

#: Phrases that are always reported, wherever their words stand one after the other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _matches(words: Column, rule: Column) -> Column:
    """Where ``rule`` matches: its places are the lengths of what stands before them."""
    found = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
    gaps = F.split(words, rule["pattern"], -1)

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(F.get(gaps, match["nth"]))
        after = start + F.length(match["text"])
        place = F.struct(start.alias("start"), after.alias("after"), rule["label"].alias("label"), rule["priority"].alias("priority"))
        return F.struct(after.alias("at"), F.array_append(state["found"], place).cast(_FOUND).alias("found"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("found"))
    numbered = F.transform(found, lambda text, nth: F.struct(nth.alias("nth"), text.alias("text")))
    return F.aggregate(numbered, nothing, add, lambda state: state["found"])


def _outermost(found: Column) -> Column:
    """Drop what lies within a finding of at least its priority.

    In order of their starts, longest first, a finding lies within an earlier one if that reaches as far. ``reach``
    has the furthest end so far among findings of priority 1, 2 and 3 at least.
    """
    ordered = F.array_sort(
        F.transform(found, lambda x: F.struct(x["start"], (-x["after"]).alias("end"), (-x["priority"]).alias("rank"), x["label"]))
    )

    def add(state: Column, x: Column) -> Column:
        end, priority = -x["end"], -x["rank"]
        place = F.struct(x["start"].alias("start"), end.alias("after"), x["label"].alias("label"), priority.alias("priority"))
        inside = F.get(state["reach"], priority - 1) >= end
        kept = F.when(inside, state["kept"]).otherwise(F.array_append(state["kept"], place).cast(_FOUND))
        reach = F.transform(state["reach"], lambda y, i: F.when(i < priority, F.greatest(y, end)).otherwise(y))
        return F.struct(reach.cast("array<int>").alias("reach"), kept.alias("kept"))

    nothing = F.struct(F.array(*[F.lit(-1)] * 3).cast("array<int>").alias("reach"), F.array().cast(_FOUND).alias("kept"))
    return F.aggregate(ordered, nothing, add, lambda state: state["kept"])


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """What each document says about its licence, one row per row of ``docs``.

    ``n_words``; ``found``, the findings with label, priority and place in the words joined by spaces; of ``phrases``
    the number of places ``n_base``, the smallest and largest word number at which one starts, and ``base_labels``;
    ``labels``, all labels; ``score``, the highest priority as a share of 3. A null text is an empty one. Without
    findings numbers are 0, places null, lists empty. Rows that repeat each get their result.
    """
    rules = license_rules() if rules is None else rules
    table = F.array(
        *(
            F.struct(
                F.lit(r.label).alias("label"), F.lit(r.priority).alias("priority"), F.lit(f" {r.keyword}").alias("keyword"),
                F.lit(f" (?:{r.pattern})(?= )").alias("pattern"),
            )
            for r in rules
        )
    )
    gate = "(?i) (?:" + "|".join(sorted({r.keyword for r in rules} | set(phrases))) + ")"
    text = F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit(" "))
    rows = docs.select("doc_id", F.regexp_replace(text, _GAP, " ").alias("words"))
    rows = rows.withColumn("n_words", (_spaces(F.col("words")) - 1).cast("long"))
    # only documents with a keyword keep their words
    rows = rows.withColumn("words", F.when(F.col("words").rlike(gate), F.translate("words", _UPPER, _LOWER)))

    words = F.col("words")
    for k, phrase in enumerate(phrases):
        rows = rows.withColumn(f"parts{k}", F.split(words, f" (?={phrase} )", -1))
    parts = [F.col(f"parts{k}") for k in range(len(phrases))]
    has = [F.size(p) > 1 for p in parts]
    tried = F.filter(table, lambda rule: F.contains(words, rule["keyword"]))
    found = _outermost(F.flatten(F.transform(tried, lambda rule: _matches(words, rule))))
    rows = rows.select(
        "doc_id",
        "n_words",
        F.coalesce(sum(F.size(p) - 1 for p in parts), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(F.array(*(F.when(h, _spaces(F.get(p, F.lit(0)))) for h, p in zip(has, parts)))).cast("long").alias("first_word"),
        F.array_max(F.array(*(F.when(h, F.col("n_words") - _spaces(F.element_at(p, -1))) for h, p in zip(has, parts)))).cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(*(F.when(h, F.lit(v)) for h, v in zip(has, phrases.values())))))).alias("base_labels"),
        F.coalesce(F.when(words.isNotNull(), found), F.array().cast(_FOUND)).alias("found"),
    )
    labels = F.array_sort(F.array_union("base_labels", F.transform("found", lambda x: x["label"])))
    priority = F.coalesce(F.array_max(F.transform("found", lambda x: x["priority"])), F.signum(F.size("base_labels")), F.lit(0))
    return rows.withColumn("labels", labels).withColumn("score", priority / F.lit(3.0))
