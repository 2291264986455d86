"""Infer date formats and column names for unlabelled input by comparing it with other data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions import (
    first_true,
    fold_digits,
    lower_text,
    normalize_date,
    normalize_time,
)
from tidemill.operators import (
    constant_rows,
    count_by,
    latest_per_key,
    select_columns,
    select_once,
)
from tidemill.plans.orders.audit import count_values_by_position
from tidemill.plans.orders.cleaning import ORDER_COLUMNS, ORDER_FORMAT
from tidemill.plans.orders.packed import N_TOKENS, is_well_formed
from tidemill.storage.scratch import cut_lineage

# Text to strip before parsing a date: times, weekdays, ordinal suffixes and the word "of".
_DATE_NOISE = (
    r"(?:t|(?<![\s,])[\s,]++(?:at\s++)?)\d{1,2}:\d\d.*"
    r"|^\W*(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*"
    r"|(?<=\d)(?:st|nd|rd|th)\b|\bof\b"
)
_MONTH_NAME = r"(?<![a-z])(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[a-z]*"

# Date formats for each field order, after separators are normalised to dashes.
_FIELD_ORDERS = {
    "ymd": ("yyyy-M-d", "yyyy-MMM-d", "yyyyMMdd"),
    "mdy": ("M-d-yyyy", "M-d-yy", "MMM-d-yyyy", "MMM-d-yy"),
    "dmy": ("d-M-yyyy", "d-M-yy", "d-MMM-yyyy", "d-MMM-yy"),
}

# Features are hashed into this many buckets to bound the size of each position's profile.
_N_FEATURE_BUCKETS = 2**16

# Thresholds for proposing a column name. Fill rate is relative to the most populated position.
_MIN_SIMILARITY = 0.3
_MIN_FILL_RATE = 0.05


def rescue_dates(feed: DataFrame) -> DataFrame:
    """Infer dates that match no known format, returning one row per order and unparsed column.

    `field_order` can usually be determined from the value itself. If day and month could be swapped
    (`was_ambiguous`), it follows the majority of unambiguous values with the same column and
    separator, defaulting to month-first on a tie. `rescued_date` is null for text that is not a
    date.
    """
    date_columns = ["departure_date", "return_date"]
    raw_dates = feed.unpivot(
        "order_id", date_columns, "column_name", "raw_value"
    ).dropna()
    unparsed_dates = raw_dates.filter(normalize_date("raw_value").isNull()).distinct()

    stripped = F.regexp_replace(lower_text(fold_digits("raw_value")), _DATE_NOISE, "")
    fields = F.regexp_extract_all(
        F.regexp_replace(stripped, _MONTH_NAME, "$1"), F.lit(r"(\d+|\p{L}+)")
    )
    separator = F.regexp_extract(stripped, r"\d([-./ ])", 1)
    parsed_columns = {
        name: normalize_date("dashed", formats)
        for name, formats in _FIELD_ORDERS.items()
    }
    candidates = (
        select_once(
            unparsed_dates, "*", dashed=F.array_join(fields, "-"), separator=separator
        )
        .withColumns(parsed_columns)
        .transform(cut_lineage)
    )

    ymd, mdy, dmy = map(F.col, _FIELD_ORDERS)
    # Small enough to broadcast: at most ten rows (two columns by five separators).
    majority_formats = candidates.groupBy("column_name", "separator").agg(
        (F.count(dmy) > F.count(mdy)).alias("day_first")
    )
    conditions = {
        "ymd": ymd.isNotNull(),
        "dmy": dmy.isNotNull() & (mdy.isNull() | F.col("day_first")),
        "mdy": mdy.isNotNull(),
    }
    return select_columns(
        candidates.join(F.broadcast(majority_formats), ["column_name", "separator"]),
        *raw_dates.columns,
        field_order=first_true(
            [(condition, order) for order, condition in conditions.items()]
        ),
        rescued_date=first_true(
            [(condition, F.col(order)) for order, condition in conditions.items()]
        ),
        was_ambiguous=(mdy != dmy).eqNullSafe(True),
    )


def discover_layout(
    lines: DataFrame, messages: DataFrame, feed: DataFrame
) -> DataFrame:
    """Propose a feed column name for each field position in export lines and packed messages.

    `likeness` is a similarity score from 0 to 1: the overlap between the value and pattern
    distributions of a position and its `closest_column`. Within a source, only the best match for a
    column gets it as `proposed_name`, so duplicate and similar fields stay unnamed.
    """
    tokens = messages.filter(is_well_formed()).select(
        F.posexplode(F.split("packed", r"\|")).alias("field_pos", "value")
    )
    token_counts = count_by(tokens.filter(F.col("value") != ""), tokens.columns, "n")
    unlabelled_counts = (
        count_values_by_position(lines)
        .withColumn("source", F.lit("order_lines"))
        .unionByName(token_counts.withColumn("source", F.lit("packed_bookings")))
    )
    feed_values = feed.unpivot([], list(ORDER_COLUMNS), "column_name", "value")
    labelled_counts = count_by(
        feed_values.filter(F.col("value") != ""), feed_values.columns, "n"
    )

    position_keys = ["source", "field_pos"]
    widths = {"order_lines": ORDER_FORMAT.width, "packed_bookings": N_TOKENS}
    all_positions = feed.sparkSession.range(1, numPartitions=1).select(
        constant_rows(
            [(source, pos) for source, n in widths.items() for pos in range(n)],
            position_keys,
        )
    )
    reference_shares = select_columns(
        _compute_feature_shares(labelled_counts, ["column_name"]),
        "column_name",
        "trait",
        known_share=F.col("share"),
    )
    overlap = F.least("share", F.coalesce("known_share", F.lit(0.0)))
    # Join fan-out is bounded: a feature has at most one row per position on the left and one per
    # column on the right.
    best_matches = (
        _compute_feature_shares(unlabelled_counts, position_keys)
        .join(reference_shares, "trait", "left")
        .unionByName(all_positions, allowMissingColumns=True)
        .groupBy(*position_keys, F.col("column_name").alias("closest_column"))
        .agg(
            F.max("n_filled").alias("n_filled"),
            F.round(F.sum(overlap), 6).alias("likeness"),
        )
        .transform(
            latest_per_key,
            position_keys,
            ["likeness"],
            n_filled=F.zeroifnull(F.max("n_filled")),
        )
    )
    max_filled = F.max("n_filled").over(Window.partitionBy("source"))
    is_eligible = (F.col("likeness") >= _MIN_SIMILARITY) & (
        F.col("n_filled") >= _MIN_FILL_RATE * max_filled
    )
    candidate_window = Window.partitionBy("source", "closest_column", "eligible")
    is_top_ranked = (
        F.row_number().over(candidate_window.orderBy(F.desc("likeness"), "field_pos"))
        == 1
    )
    return select_columns(
        best_matches.withColumn("eligible", is_eligible),
        *position_keys,
        "n_filled",
        "closest_column",
        "likeness",
        proposed_name=F.when(
            F.col("eligible") & is_top_ranked, F.col("closest_column")
        ),
    )


def _compute_feature_shares(
    value_counts: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Compute the `share` of each feature (`trait`) within its group, and the group's `n_filled`."""
    features = _hash_features(F.col("value"))
    total = F.sum(F.sum("n")).over(Window.partitionBy(*group_keys))
    return (
        value_counts.select(
            *group_keys, "n", F.explode(F.array(*features)).alias("trait")
        )
        .groupBy(*group_keys, "trait")
        .agg(
            (F.sum("n") / total).alias("share"),
            (total / len(features)).cast("bigint").alias("n_filled"),
        )
    )


def _hash_features(value: Column) -> list[Column]:
    """Hash a value's normalised form and its character pattern into feature buckets.

    The normalised form truncates dates to the month and times to the hour.
    """
    month = F.trunc(normalize_date(value), "month")
    hour = F.left(normalize_time(value), F.lit(3))
    normalized = F.coalesce(month.cast("string"), hour, lower_text(value))
    pattern = value
    for char_class, symbol in ((r"\p{Ll}+", "a"), (r"\p{Lu}", "A"), (r"\p{N}", "9")):
        pattern = F.regexp_replace(pattern, char_class, symbol)
    features = enumerate([normalized, pattern])
    return [
        F.pmod(F.xxhash64(F.lit(seed), feature), F.lit(_N_FEATURE_BUCKETS))
        for seed, feature in features
    ]
