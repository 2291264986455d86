"""Derive current account details, histories and identity clusters from user records.

An account is identified by an exact match on a non-empty username. Its current record is the one
with the latest `fetched_at`, with ties going to the last ingested (highest `record_id`).
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions import (
    email_provider,
    lower_text,
    null_unless_match,
    to_local_time,
)
from tidemill.functions.clock import PUBLISHING_ZONE
from tidemill.operators import (
    count_by,
    latest_per_key,
    lookup_join,
    measure_skew,
    select_columns,
    select_nested,
    top_per_group,
    with_previous,
    with_running_total,
)
from tidemill.operators.graph import connected_components
from tidemill.plans.users.responses import USER_PATHS
from tidemill.storage.scratch import cut_lineage, stage

RECENCY = ("fetched_at", "record_id")

# Epoch timestamps before this are treated as invalid.
EARLIEST_PLAUSIBLE_TIME = datetime(1910, 1, 1, tzinfo=UTC)


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten nested records to the published user columns, then `record_id` and `fetched_at`."""
    return select_nested(records, [*USER_PATHS, "record_id", "fetched_at"])


def filter_account_records(records: DataFrame) -> DataFrame:
    """Return the records with a non-empty username."""
    return records.filter(F.col("username") != "")


def flatten_account_records(records: DataFrame) -> DataFrame:
    """Filter to records with a non-empty username and flatten them."""
    return flatten_records(filter_account_records(records))


def current_accounts(seen: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each account's latest record, with optional aggregates over all of its records."""
    return latest_per_key(seen, ["username"], RECENCY, **aggregates)


def build_address_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of city and state per account; `valid_to` is null if current."""
    addresses = flatten_account_records(records).select(
        "username", *RECENCY, F.struct("city", "state").alias("home")
    )
    skew = measure_skew(addresses, ["username"])
    address_changed = (~F.col("home").eqNullSafe(F.col("last_home"))).cast("int")
    periods = (
        latest_per_key(addresses, ["username", "fetched_at"], ["record_id"])
        .transform(with_previous, skew, ["fetched_at"], "home", "last_home")
        .transform(with_running_total, skew, ["fetched_at"], address_changed, "period")
        .groupBy("username", "period", "home.city", "home.state")
        .agg(F.min("fetched_at").alias("valid_from"), F.count("*").alias("n_sightings"))
    )
    return with_previous(
        periods, skew, [F.desc("period")], "valid_from", "valid_to"
    ).select("username", "valid_from", "valid_to", "city", "state", "n_sightings")


def provider_shares(records: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` email providers per state, with their state and overall shares."""
    accounts = current_accounts(
        flatten_account_records(records).select("username", *RECENCY, "state", "email")
    )
    provider = lower_text(F.trim(email_provider("email")))
    users = accounts.filter(F.col("email").contains("@") & (provider != ""))
    counts = cut_lineage(
        count_by(users, ["state", provider.alias("email_provider")], "n_users")
    )
    total_users = counts.agg(F.sum("n_users")).scalar()
    overall_shares = (
        counts.groupBy("email_provider")
        .agg(F.sum("n_users").alias("n_overall"))
        .select(
            "email_provider", (F.col("n_overall") / total_users).alias("overall_share")
        )
    )
    rank_col = "provider_rank"
    share_col = "state_share"
    return (
        top_per_group(
            counts, "state", "email_provider", "n_users", k, rank_col, share_col
        )
        .join(overall_shares, "email_provider")
        .select(
            "state", rank_col, "email_provider", "n_users", share_col, "overall_share"
        )
    )


def registration_cohorts(records: DataFrame, zone: str = PUBLISHING_ZONE) -> DataFrame:
    """Count accounts by local registration month, gender and 10-year age band at registration."""

    def epoch_to_local_date(column: str) -> Column:
        min_epoch = int(EARLIEST_PLAUSIBLE_TIME.timestamp())
        valid_epoch = F.when(
            F.col(column).between(min_epoch, F.unix_seconds("fetched_at")),
            F.col(column),
        )
        return to_local_time(F.timestamp_seconds(valid_epoch), zone).cast("date")

    def to_yyyymmdd(column: str) -> Column:
        return F.year(column) * 10_000 + F.month(column) * 100 + F.dayofmonth(column)

    account_records = flatten_account_records(records).select(
        "username", *RECENCY, "gender", "registered", "dob"
    )
    account_dates = select_columns(
        current_accounts(account_records),
        "gender",
        joined=epoch_to_local_date("registered"),
        born=epoch_to_local_date("dob"),
    )
    # Two dates encoded as yyyymmdd differ by 10,000 for each completed year between them.
    age_decades = F.floor((to_yyyymmdd("joined") - to_yyyymmdd("born")) / 100_000).cast(
        "int"
    )
    cohort_keys = [
        F.trunc("joined", "month").alias("cohort_month"),
        "gender",
        F.when(age_decades >= 0, age_decades * 10).alias("age_band"),
    ]
    return count_by(account_dates, cohort_keys, "n_users")


def cluster_identities(records: DataFrame) -> DataFrame:
    """Cluster accounts transitively linked by current or historical emails and phone numbers.

    Each cluster is named after its minimum username. All-zero phone numbers are ignored.
    """
    account_records = flatten_account_records(records)
    email = F.when(F.col("email").contains("@"), lower_text(F.trim("email")))
    phone = F.regexp_replace(null_unless_match("phone", "[1-9]"), "[^0-9]+", "")
    # Only emails contain '@', so they can share a column with phone numbers without collisions.
    contact = F.explode(F.array(email, phone)).alias("contact")
    contacts = stage(
        account_records.select("record_id", "username", contact).dropna(), "contacts"
    )

    # Link each account to the contact's minimum username to avoid generating all pairwise edges.
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("username").alias("first"), F.max("username").alias("last"))
        .filter(F.col("first") != F.col("last"))
    )
    links = lookup_join(
        contacts,
        shared_contacts,
        measure_skew(contacts, ["contact"]),
        "record_id",
        "inner",
    )
    edges = links.select("username", "first").toDF("src", "dst")
    members = cut_lineage(
        connected_components(edges).withColumnRenamed("node", "username")
    )
    clusters = members.groupBy("component").agg(
        F.min("username").alias("cluster_name"), F.count("*").alias("cluster_size")
    )
    clustered_accounts = lookup_join(
        members, clusters, measure_skew(members, ["component"]), "username"
    )
    return select_columns(
        account_records.select("username")
        .distinct()
        .join(clustered_accounts, "username", "left"),
        "username",
        cluster_name=F.coalesce("cluster_name", "username"),
        cluster_size=F.coalesce("cluster_size", F.lit(1)),
    )
