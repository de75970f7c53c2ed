"""Model features: lags, rolling statistics, calendar, activity history and household profile.

All window features of a panel come from **one** ``select`` over one window specification
``partitionBy(keys).orderBy(month)``, which Spark plans as a single sort and window node.  Row offsets equal
month offsets only because the panel is dense (see :func:`demandcast.operators.panel.dense_panel`), and the
panel arrives hash-partitioned by the keys, so no exchange is added.  Every window frame ends at the current row
or before it: changing month t never changes a feature at or before t except the row's own label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.codes import encode_card_type

MONTH = "month"
QTY = "total_qty"

LAGS = (1, 2, 3, 6, 12)
ROLLING_WINDOWS = (3, 6)
# Months of the festival season (October, November) and the monsoon (June to August).
FESTIVAL_MONTHS = (10, 11)
MONSOON_MONTHS = (6, 7, 8)
# Age bands: child below 18, adult 18 to 60 inclusive, elderly above 60.
CHILD_BELOW = 18
ELDERLY_ABOVE = 60

# Model inputs, in order.  The label is the same row's total_qty unless another measure is chosen; lag_12 and yoy_change are never inputs
# (yoy_change contains the label).
MODEL_LAGS = (1, 2, 3, 6)
LAG_FEATURES = [f"lag_{n}" for n in MODEL_LAGS]
ROLLING_FEATURES = ["rolling_mean_3m", "rolling_mean_6m", "rolling_std_3m", "rolling_std_6m"]
CALENDAR_FEATURES = ["month_sin", "month_cos", "quarter", "is_festival_season", "is_monsoon"]
HISTORY_FEATURES = ["cumulative_active_months", "cumulative_avg_qty", "months_since_start", "activity_rate"]
TIME_FEATURES = LAG_FEATURES + ROLLING_FEATURES + CALENDAR_FEATURES + HISTORY_FEATURES
HOUSEHOLD_FEATURES = [
    "num_members", "avg_age", "gender_ratio", "num_children", "num_adults", "num_elderly",
    "card_type_encoded", "NO_OF_MEMBERS",
]
CARD_FEATURES = TIME_FEATURES + HOUSEHOLD_FEATURES


def _window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(MONTH)


def lag_columns(keys: Sequence[str], lags: Sequence[int] = LAGS, label: str = QTY) -> list[Column]:
    w = _window(keys)
    return [F.lag(F.col(label), n).over(w).cast("double").alias(f"lag_{n}") for n in lags]


def rolling_columns(keys: Sequence[str], windows: Sequence[int] = ROLLING_WINDOWS, label: str = QTY) -> list[Column]:
    """Mean and sample deviation of the previous n months, the current one excluded (one value suffices for
    the mean; the deviation needs two)."""
    w = _window(keys)
    cols = []
    for n in windows:
        cols.append(F.avg(label).over(w.rowsBetween(-n, -1)).alias(f"rolling_mean_{n}m"))
    for n in windows:
        cols.append(F.stddev_samp(label).over(w.rowsBetween(-n, -1)).alias(f"rolling_std_{n}m"))
    return cols


def calendar_columns(month: Column | str = MONTH) -> list[Column]:
    m = F.month(F.col(month) if isinstance(month, str) else month)
    angle = F.lit(2.0) * F.pi() * m / F.lit(12.0)
    return [
        F.sin(angle).alias("month_sin"),
        F.cos(angle).alias("month_cos"),
        F.quarter(F.col(MONTH)).alias("quarter"),
        m.isin(*FESTIVAL_MONTHS).cast("int").alias("is_festival_season"),
        m.isin(*MONSOON_MONTHS).cast("int").alias("is_monsoon"),
    ]


def history_columns(keys: Sequence[str]) -> list[Column]:
    """Earlier active months, mean of all earlier months (zeros included), panel position, activity rate.

    The position counts from the global panel start, not from the entity's first line, and the activity rate
    counts the current month only in the denominator, so it never reaches 1.
    """
    w = _window(keys)
    past = w.rowsBetween(Window.unboundedPreceding, -1)
    active = F.count_if(F.col(QTY) > 0).over(past)
    position = (F.row_number().over(w) - 1).cast("int")
    return [
        active.alias("cumulative_active_months"),
        F.avg(QTY).over(past).alias("cumulative_avg_qty"),
        position.alias("months_since_start"),
        (active / (position + 1)).cast("double").alias("activity_rate"),
    ]


def calendar_table(months: DataFrame) -> DataFrame:
    """Calendar features of each month of a one-column ``month`` frame."""
    m = F.month(MONTH)
    return months.select(
        MONTH,
        m.alias("month_of_year"),
        F.year(MONTH).alias("year"),
        *calendar_columns(),
    ).select(MONTH, "month_of_year", "year", "quarter", "month_sin", "month_cos", "is_festival_season", "is_monsoon")


def time_features(panel: DataFrame, keys: Sequence[str], extra_lags: Sequence[int] = (12,), with_yoy: bool = False,
                  label: str = QTY, lags: Sequence[int] = MODEL_LAGS) -> DataFrame:
    """Panel keys, month and label plus the time features (and ``lag_12`` / ``yoy_change`` on request).

    Lags and rolling statistics look back on ``label``, the activity history always on the quantity.
    """
    keys = list(keys)
    cols = [*keys, MONTH, F.col(label)] + lag_columns(keys, sorted({*lags, *extra_lags}), label) + rolling_columns(keys, label=label) \
        + calendar_columns() + history_columns(keys)
    out = panel.select(*cols)
    if with_yoy:
        out = out.withColumn("yoy_change", F.col(QTY) - F.col("lag_12"))
    return out


def household_profile(members: DataFrame) -> DataFrame:
    """Per card: members with an id, age statistics, exact-gender counts and ratio, age-band counts.

    ``members`` are typed members (``age`` numeric).  Gender matches exactly ``Female`` / ``Male``; a NULL age
    falls in no band; ``gender_ratio`` is NULL when the card has no member with an id.
    """
    age = F.col("age")
    return members.groupBy("card_no").agg(
        F.count("member_id").alias("num_members"),
        F.avg(age).alias("avg_age"),
        F.min(age).alias("min_age"),
        F.max(age).alias("max_age"),
        F.count_if(F.col("gender") == "Female").alias("num_females"),
        F.count_if(F.col("gender") == "Male").alias("num_males"),
        F.count_if(age < CHILD_BELOW).alias("num_children"),
        F.count_if((age >= CHILD_BELOW) & (age <= ELDERLY_ABOVE)).alias("num_adults"),
        F.count_if(age > ELDERLY_ABOVE).alias("num_elderly"),
    ).select(
        "card_no", "num_members", "avg_age", "min_age", "max_age", "num_females", "num_males",
        F.try_divide(F.col("num_females"), F.col("num_members")).cast("double").alias("gender_ratio"),
        "num_children", "num_adults", "num_elderly",
    )


def attach_demographics(panel: DataFrame, profile: DataFrame, cards: DataFrame) -> DataFrame:
    """Card panel rows with household profile, card type, its numeric code and household size.

    Each row joins every card row with its card number, so a card listed k times yields k copies of each
    panel row (exact repeats included); a card with no card row keeps one copy with NULL type and size.
    ``cards`` are typed cards.  Both joins are on ``card_no`` against a panel already partitioned by it.
    """
    prof = profile.select("card_no", "num_members", "avg_age", "gender_ratio", "num_children", "num_adults",
                          "num_elderly")
    card_cols = cards.select("card_no", "CARD_TYPE", "NO_OF_MEMBERS")
    return (
        panel.join(prof, "card_no", "left")
        .join(card_cols, "card_no", "left")
        .withColumn("card_type_encoded", encode_card_type("CARD_TYPE"))
    )


def feature_table(panel: DataFrame, keys: Sequence[str], profile: DataFrame | None = None,
                  cards: DataFrame | None = None, label: str = QTY, lags: Sequence[int] = MODEL_LAGS) -> DataFrame:
    """Model table of a level: keys, month, label and its features.

    Household features are attached when ``profile`` and ``cards`` are given and ``card_no`` is a key; window
    features are computed before that join, so copies of a row carry equal window values.
    """
    keys = list(keys)
    feats = time_features(panel, keys, extra_lags=(), label=label, lags=lags)
    household = profile is not None and cards is not None and "card_no" in keys
    if household:
        feats = attach_demographics(feats, profile, cards)
    return feats.select(*keys, MONTH, label, *feature_columns(keys, household, lags))


def feature_columns(keys: Sequence[str], with_household: bool, lags: Sequence[int] = MODEL_LAGS) -> list[str]:
    columns = [f"lag_{n}" for n in lags] + ROLLING_FEATURES + CALENDAR_FEATURES + HISTORY_FEATURES
    return columns + HOUSEHOLD_FEATURES if with_household and "card_no" in keys else columns
