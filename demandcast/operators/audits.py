"""Load summaries and data-quality audits of the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.parsing import parse_number
from demandcast.operators.tasks import small_tasks


def input_profile(raw_lines: DataFrame, raw_members: DataFrame, raw_cards: DataFrame) -> DataFrame:
    """Rows, allotment range (transactions only) and distinct non-null cards (not for the card table)."""
    none_ts = F.lit(None).cast("timestamp_ntz")
    txn = raw_lines.agg(
        F.lit("transactions").alias("source"),
        F.count(F.lit(1)).alias("num_rows"),
        F.min("ALLOTMENT_MONTH").alias("min_month"),
        F.max("ALLOTMENT_MONTH").alias("max_month"),
        F.count_distinct("card_no").alias("distinct_cards"),
    )
    mem = raw_members.agg(
        F.lit("members").alias("source"), F.count(F.lit(1)).alias("num_rows"),
        none_ts.alias("min_month"), none_ts.alias("max_month"),
        F.count_distinct("card_no").alias("distinct_cards"),
    )
    crd = raw_cards.agg(
        F.lit("cards").alias("source"), F.count(F.lit(1)).alias("num_rows"),
        none_ts.alias("min_month"), none_ts.alias("max_month"),
        F.lit(None).cast("bigint").alias("distinct_cards"),
    )
    return txn.unionByName(mem).unionByName(crd)


def card_dimension_check(raw_cards: DataFrame) -> DataFrame:
    """Cards listed more than once: rows, distinct non-null types as written, and whether all copies agree."""
    cols = [c for c in raw_cards.columns if c != "card_no"]
    return (
        raw_cards.groupBy("card_no")
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count_distinct("CARD_TYPE").alias("num_types"),
            # Distinct full rows; the struct compares NULL equal to NULL.
            F.count_distinct(F.struct(*cols)).alias("_variants"),
        )
        .where(F.col("num_rows") > 1)
        .select("card_no", "num_rows", "num_types", (F.col("_variants") == 1).alias("identical"))
    )


class DuplicateCards(ValueError):
    """Raised when the card table lists a card more than once and uniqueness was required."""


def require_unique_cards(cards: DataFrame) -> DataFrame:
    """Return ``cards`` unchanged, or raise when a card number occurs more than once.

    Repeated card rows multiply panel rows and count a card twice in the report views; jobs that must not
    do so call this first.  The check is one aggregation; only up to five offending numbers reach the driver.
    """
    dup = cards.groupBy("card_no").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sample = [r["card_no"] for r in dup.limit(5).collect()]
    if sample:
        raise DuplicateCards(f"card numbers listed more than once, for example {sample}")
    return cards


def duplicate_line_audit(raw_lines: DataFrame) -> DataFrame:
    """Distinct lines occurring at least twice with all ten columns equal (NULLs equal), with their count."""
    cols = raw_lines.columns
    return small_tasks(raw_lines, *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def card_type_audit(lines: DataFrame, cards: DataFrame) -> DataFrame:
    """Lines per card type received from the card table; lines with no match count under a NULL type.

    Lines are counted per card first (map-side partial aggregation), so the join moves one row per card, not
    one per line, and a card with a huge share of the lines is no hot spot.
    """
    per_card = lines.groupBy("card_no").agg(F.count(F.lit(1)).alias("_lines"))
    pairs = cards.select("card_no", "CARD_TYPE").distinct()
    return (
        per_card.join(pairs, "card_no", "left")
        .groupBy("CARD_TYPE")
        .agg(F.sum("_lines").alias("num_lines"))
    )


def qty_by(lines: DataFrame, key: str) -> DataFrame:
    """Sum (0 if none), mean and count of parsed quantities per non-null ``key`` value as written."""
    return (
        lines.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.coalesce(F.sum("qty"), F.lit(0.0)).alias("qty_sum"),
            F.avg("qty").alias("qty_mean"),
            F.count("qty").alias("qty_count"),
        )
    )


def unparsable_quantities(raw_lines: DataFrame) -> DataFrame:
    """Raw quantity texts that fail to parse, with how often each occurs."""
    return (
        raw_lines.where(F.col("qty").isNotNull() & parse_number("qty").isNull())
        .groupBy("qty").agg(F.count(F.lit(1)).alias("num_lines"))
    )


def household_size_mismatch(cards: DataFrame, members: DataFrame) -> DataFrame:
    """Card rows whose declared household size differs from the member list, or cannot be read.

    ``listed_members`` counts the distinct member ids listed for the card (0 when none); ``declared_members``
    is the parsed ``NO_OF_MEMBERS`` of typed cards.  Both feed the model's household features, so a mismatch
    is worth fixing at the source.  One row per distinct (card, declared size) that disagrees.
    """
    listed = members.groupBy("card_no").agg(F.count_distinct("member_id").alias("listed_members"))
    declared = cards.select("card_no", F.col("NO_OF_MEMBERS").alias("declared_members")).distinct()
    out = declared.join(listed, "card_no", "left").select(
        "card_no", "declared_members", F.coalesce("listed_members", F.lit(0)).alias("listed_members"))
    return out.where(
        F.col("declared_members").isNull() | (F.col("declared_members") != F.col("listed_members"))
    ).withColumn("difference", F.col("declared_members") - F.col("listed_members"))
