"""Bank closure analytics: closures by state, acquirer activity and final ownership."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions import first_true, lower_text, normalize_date, upper_text
from tidemill.operators import (
    count_by,
    latest_per_key,
    lookup_join,
    measure_skew,
    require_non_null,
    select_columns,
    select_once,
    top_per_group,
)
from tidemill.operators.graph import resolve_chains
from tidemill.operators.similarity import find_similar_pairs
from tidemill.storage.scratch import cut_lineage


def closed_banks(entries: DataFrame) -> DataFrame:
    """Return the latest entry per non-null cert, with names lowercased and states uppercased.

    Returns `cert`, `name`, `state`, `acquirer`, `acquirer_as_listed` and the date `closed_on`.
    """
    valid_entries = require_non_null(entries, ["cert"]).select(
        "cert",
        "listed_at",
        "entry_id",
        "bank_name",
        "state",
        "acquirer",
        "closing_date",
    )
    return select_once(
        latest_per_key(valid_entries, ["cert"], ["listed_at", "entry_id"]),
        "cert",
        lower_text("bank_name").alias("name"),
        upper_text("state").alias("state"),
        lower_text("acquirer").alias("acquirer"),
        F.col("acquirer").alias("acquirer_as_listed"),
        closed_on=normalize_date("closing_date"),
    )


def closures_rollup(entries: DataFrame) -> DataFrame:
    """Count closed banks by state and closing year, with state subtotals and a grand total."""
    level = F.grouping_id()
    grain = first_true(
        [(level == 0, "state_year"), (level == 1, "state")], otherwise="all"
    )
    return (
        closed_banks(entries)
        .withColumn("closing_year", F.year("closed_on"))
        .rollup("state", "closing_year")
        .agg(
            grain.alias("grain"),
            F.count("*").alias("n_banks"),
            F.count_if(F.col("acquirer").isNull()).alias("n_unsold"),
            F.count_distinct("acquirer").alias("n_acquirers"),
        )
        .select("grain", "state", "closing_year", "n_banks", "n_unsold", "n_acquirers")
    )


def top_acquirers(entries: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` acquirers in each state by number of banks acquired."""
    acquisitions = (
        require_non_null(closed_banks(entries), ["acquirer"])
        .groupBy("state", "acquirer")
        .agg(
            F.count("*").alias("n_banks"),
            F.min("closed_on").alias("first_closing"),
            F.max("closed_on").alias("last_closing"),
        )
    )
    rank_column = "acquirer_rank"
    share_column = "state_share"
    return top_per_group(
        acquisitions, "state", "acquirer", "n_banks", k, rank_column, share_column
    ).select(
        "state",
        rank_column,
        "acquirer",
        "n_banks",
        share_column,
        "first_closing",
        "last_closing",
    )


def acquisition_waves(entries: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionize each acquirer's acquisitions into waves of two or more banks.

    A gap of more than `max_gap_days` between consecutive acquisitions starts a new wave.
    """
    day_keys = ["acquirer", "closed_on"]
    acquired_banks = require_non_null(closed_banks(entries), day_keys)
    acquisitions = cut_lineage(
        count_by(acquired_banks, [*day_keys, "state"], "n_banks")
    )

    # Each window partition has at most one row per date, regardless of the number of acquisitions.
    acquirer_window = Window.partitionBy("acquirer").orderBy("closed_on")
    within_gap = (
        F.datediff("closed_on", F.lag("closed_on").over(acquirer_window))
        <= max_gap_days
    )
    waves = (
        acquisitions.select(*day_keys)
        .distinct()
        .withColumn(
            "opens_wave", F.when(within_gap, None).otherwise(F.col("closed_on"))
        )
        .select(
            *day_keys, F.max("opens_wave").over(acquirer_window).alias("wave_start")
        )
    )
    return (
        acquisitions.join(waves, day_keys)
        .groupBy("acquirer", "wave_start")
        .agg(
            F.max("closed_on").alias("wave_end"),
            F.sum("n_banks").alias("n_banks"),
            F.count_distinct("state").alias("n_states"),
        )
        .filter(F.col("n_banks") >= 2)
    )


def name_near_matches(entries: DataFrame, max_edits: int = 2) -> DataFrame:
    """Fuzzy-match bank names within each state by edit distance, flagging pairs that share a cert."""
    state = upper_text("state")
    name = lower_text("bank_name")
    normalized = select_columns(entries, "cert", state=state, name_a=name)
    pair_keys = ["state", "name_a", "name_b"]
    pairs = cut_lineage(
        find_similar_pairs(normalized, "state", "name_a", max_edits).toDF(
            *pair_keys, "distance"
        )
    )

    certs = normalized.dropna().distinct()
    same_cert_pairs = (
        lookup_join(
            certs, pairs, measure_skew(normalized, ["state", "name_a"]), "cert", "inner"
        )
        .join(
            certs.withColumnRenamed("name_a", "name_b"),
            ["cert", "state", "name_b"],
            "semi",
        )
        .select(*pair_keys, F.lit(True).alias("same_cert"))
        .distinct()
    )
    return pairs.join(same_cert_pairs, pair_keys, "left").fillna({"same_cert": False})


def successor_chains(entries: DataFrame) -> DataFrame:
    """Resolve each bank to the last bank in its acquisition chain and that bank's acquirer.

    A bank's successor is the first bank with its acquirer's name to close strictly later.
    """
    banks = cut_lineage(closed_banks(entries).drop("state"))
    chains = resolve_chains(_find_successors(banks)).toDF(
        "cert", "last_cert", "n_steps"
    )
    owners = banks.select("cert", "acquirer_as_listed").toDF("last_cert", "last_owner")
    chains_with_owner = lookup_join(
        chains, owners, measure_skew(chains, ["last_cert"]), "cert"
    )
    has_successor = F.col("n_steps").isNotNull()
    return select_columns(
        banks.join(chains_with_owner, "cert", "left"),
        "cert",
        last_cert=F.coalesce("last_cert", "cert"),
        n_steps=F.coalesce("n_steps", F.lit(0)).cast("int"),
        final_owner=F.when(has_successor, F.col("last_owner")).otherwise(
            banks.acquirer_as_listed
        ),
    )


def _find_successors(banks: DataFrame) -> DataFrame:
    """As-of join acquisitions to the acquirer's next closure by name, returning (`node`, `next`) edges."""
    day_keys = ["name", "closed_on"]
    closures = banks.select(*day_keys, "cert").dropna()
    acquisitions = (
        banks.select("acquirer", "closed_on", "cert").toDF(*day_keys, "node").dropna()
    )

    # Closures and acquisitions share one window partition per name, with at most one row per date.
    later_days_window = (
        Window.partitionBy("name")
        .orderBy(F.desc("closed_on"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_closures = (
        closures.unionByName(acquisitions.select(*day_keys), allowMissingColumns=True)
        .groupBy(*day_keys)
        .agg(F.min("cert").alias("cert"))
        .select(
            *day_keys,
            F.last("cert", ignorenulls=True).over(later_days_window).alias("next")
        )
        .filter(F.col("next").isNotNull())
    )
    edges = lookup_join(
        acquisitions,
        next_closures,
        measure_skew(acquisitions, day_keys),
        "node",
        "inner",
    )
    return edges.select("node", "next")
