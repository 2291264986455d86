"""DuckDB reference queries that compute the streaming jobs' final outputs from the full tables."""

from tidemill.plans.orders.queries_sql import CLEAN_LINES
from tidemill.plans.sql_fragments import (
    acquisition_channel_sql,
    to_local_time_sql,
    parse_number_sql,
    email_provider_sql,
    to_utc_sql,
)
from tidemill.plans.users.queries_sql import AS_STORED, RECORDS, USERS

STREAM_CLEAN_ORDERS = f"WITH {CLEAN_LINES} SELECT * FROM clean"

STREAM_HOURLY_CHANNEL_ORDERS = f"""
SELECT date_trunc('hour', {to_utc_sql("ordered_at")}) AS hour_start,
       {acquisition_channel_sql("acquisition_type")} AS channel, count(*) FILTER (NOT late) AS n_orders,
       coalesce(sum({parse_number_sql("no_pax")}) FILTER (NOT late), 0)::BIGINT AS passengers,
       count(*) FILTER (late) AS n_late
FROM (SELECT *, epoch_us(received_at) - epoch_us(ordered_at) > 86400000000 AS late
      FROM flight_orders WHERE ordered_at IS NOT NULL)
GROUP BY ALL"""

STREAM_BOOKING_MATCHES = """
WITH messages AS (
    SELECT DISTINCT message_id, upper(f[5]) AS flight_code, epoch_us(received_at) AS told_at
    FROM (SELECT *, string_split(packed, '|') AS f FROM packed_bookings)
    WHERE len(f) = 25 AND regexp_full_match(f[5], '[A-Za-z0-9]{6}')),
orders AS (
    SELECT DISTINCT order_id, upper(flight_code) AS code, epoch_us(received_at) AS placed_at
    FROM flight_orders)
SELECT message_id, order_id, flight_code, (told_at - placed_at) // 1000000 AS gap_seconds
FROM messages LEFT JOIN orders ON code = flight_code AND abs(told_at - placed_at) <= 3600000000"""

STREAM_PROVIDER_COUNTS = f"""
WITH {USERS}
SELECT gender, {email_provider_sql("email")} AS email_provider, count(*) AS count,
       max({to_utc_sql("fetched_at")}) AS last_fetched_at
FROM users GROUP BY ALL"""

STREAM_USER_EXPORT = f"""
WITH {USERS}
SELECT * EXCLUDE (fetched_at, u) {AS_STORED}, {to_local_time_sql("fetched_at")} AS "current_time"
FROM users"""

STREAM_CURRENT_USERS = f"""
WITH {RECORDS}
SELECT username, record_id, email, phone, city, state,
       min({to_utc_sql("fetched_at")}) OVER (PARTITION BY username) AS first_seen,
       {to_utc_sql("fetched_at")} AS last_seen, count(*) OVER (PARTITION BY username) AS n_sightings
FROM records WHERE username <> ''
QUALIFY row_number() OVER (PARTITION BY username ORDER BY fetched_at DESC, record_id DESC) = 1"""
