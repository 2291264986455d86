"""Breaking up a large group of documents that look alike but mostly are not near duplicates.

Filled-in templates collide on most signature coordinates, yet stay just below the threshold, and
comparing them all would take quadratic time. Their full sets rule most pairs out without loss.
Order the group's shingles from rare to common. Two sets share no more than what either has left
from the first shingle that they share, and that must be enough for both of their sizes (Xiao, Wang,
Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.frames import ROW_KEY, settle
from tidemill.llm.minhash import MinHasher
from tidemill.llm.tasks import make_row_udf
from tidemill.operators.columns import select_columns, select_once

_ROLE_KEY = ["group", *ROW_KEY, "is_probe"]
_POSTING_LIST_KEY = ["group", "shingle"]


def split_by_first_shared_shingle(roles: DataFrame, hasher: MinHasher) -> DataFrame:
    """Split each `group` of probes and targets into subgroups that preserve every possible match.

    `roles` has a target row with the `text` of each member, plus an `is_probe` row for each probe.
    """
    postings = settle(_build_prefix_postings(roles, hasher), "shingle-prefixes")
    match_bounds = postings.groupBy(
        *_POSTING_LIST_KEY, (~F.col("is_probe")).alias("is_probe")
    ).agg(F.min("size").alias("least_size"), F.max("reach").alias("most_reach"))
    candidates = postings.join(
        settle(match_bounds, "partners"), [*_POSTING_LIST_KEY, "is_probe"]
    ).filter("reach >= least_size AND size <= most_reach")
    # Posting lists with identical members, common for adjacent shingles, share a subgroup id.
    subgroup_ids = candidates.groupBy(*_POSTING_LIST_KEY).agg(
        F.hex(F.bit_xor(F.xxhash64(*_ROLE_KEY))).alias("name")
    )
    memberships = (
        candidates.join(settle(subgroup_ids, "list-names"), _POSTING_LIST_KEY)
        .select(*_ROLE_KEY, "name")
        .distinct()
    )
    return (
        roles.join(memberships, _ROLE_KEY)
        .withColumn("group", F.col("name"))
        .select(*roles.columns)
    )


def _build_prefix_postings(roles: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return a posting for each `shingle` that could be the first one a set shares with a match.

    `reach` is the maximum size of the matching set in that case.
    """
    shingles_udf = make_row_udf(
        lambda text: hasher.shingles(text).view("int64"), "array<bigint>"
    )
    shingle_sets = select_once(
        roles.dropDuplicates(_ROLE_KEY), *_ROLE_KEY, shingles=shingles_udf("text")
    )
    postings = select_columns(
        settle(shingle_sets, "shingles"),
        *_ROLE_KEY,
        size=F.array_size("shingles").cast("bigint"),
        shingle=F.explode("shingles"),
    )
    doc_freq = (
        postings.filter("NOT is_probe")
        .groupBy(*_POSTING_LIST_KEY)
        .count()
        .filter("count > 1")
    )
    frequency_window = Window.partitionBy(*_ROLE_KEY).orderBy(
        F.desc("count"), "shingle"
    )
    n_remaining = F.row_number().over(frequency_window).cast("bigint")
    numerator, denominator = hasher.threshold.as_integer_ratio()
    return (
        postings.join(settle(doc_freq, "holders"), _POSTING_LIST_KEY)
        .withColumn("n_left", n_remaining)
        .filter(f"n_left * {denominator} >= size * {numerator}")
        .selectExpr(
            *postings.columns,
            f"n_left * {numerator + denominator} DIV {numerator} - size AS reach",
        )
    )
