"""DuckDB reference SQL for the user queries."""

from tidemill.plans.sql_fragments import (
    LOCAL_LOAD_TIME,
    to_local_time_sql,
    email_provider_sql,
    to_utc_sql,
    utc_period_start_sql,
)


def json_text_sql(path: str) -> str:
    """Build SQL that extracts the JSON string at `path` from the user object `u`."""
    return f"CASE WHEN json_type(u, '$.{path}') = 'VARCHAR' THEN u ->> '$.{path}' END"


def json_integer_sql(path: str) -> str:
    """Build SQL that extracts the 64-bit JSON integer at `path` from the user object `u`."""
    value = f"TRY_CAST(u ->> '$.{path}' AS BIGINT)"
    return (
        f"CASE WHEN json_type(u, '$.{path}') IN ('BIGINT', 'UBIGINT') THEN {value} END"
    )


USERS = f"""responses AS (
    SELECT *, CASE WHEN json_type(document, '$.results') = 'ARRAY'
                   THEN json_extract(document, '$.results[*]') END AS results
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM user_payloads)),
elements AS (
    SELECT payload_id, fetched_at, generate_subscripts(results, 1)::INT - 1 AS result_pos,
           json_extract(unnest(results), '$.user') AS u
    FROM responses),
users AS (
    SELECT payload_id, result_pos, {json_text_sql("email")} AS email, {json_text_sql("gender")} AS gender,
           {json_text_sql("location.city")} AS city, {json_text_sql("location.state")} AS state,
           {json_text_sql("name.last")} AS "last", {json_text_sql("phone")} AS phone,
           {json_integer_sql("registered")} AS registered, {json_text_sql("username")} AS username,
           {json_integer_sql("dob")} AS dob, fetched_at, u
    FROM elements WHERE json_type(u) = 'OBJECT')"""

RECORDS = """records AS (
    SELECT email, gender, location.city, location.state, name.last, phone, registered, username,
           dob, record_id, fetched_at
    FROM user_records)"""

AS_STORED = "REPLACE (nullif(gender, '') AS gender, nullif(state, '') AS state)"

_LATEST = "ORDER BY fetched_at DESC, record_id DESC"
_ACCOUNTS = f"""{RECORDS},
accounts AS (
    SELECT * FROM records WHERE username <> ''
    QUALIFY row_number() OVER (PARTITION BY username {_LATEST}) = 1)"""

_MEMBERS = f"""{USERS},
members AS (
    SELECT fetched_at, []::VARCHAR[] AS names, u AS member FROM users
    UNION ALL
    SELECT fetched_at, list_append(names, name), json_extract(member, '$."' || name || '"')
    FROM (SELECT *, unnest(json_keys(member)) AS name FROM members))"""

USER_PAYLOAD_ROWS = f"WITH {USERS} SELECT * EXCLUDE (fetched_at, u) FROM users"

USER_PAYLOAD_VALIDATION = f"""
WITH {USERS}
SELECT payload_id,
       CASE WHEN coalesce(body, '') = '' THEN 'no_body' WHEN document IS NULL THEN 'not_json'
            WHEN results IS NULL THEN 'no_results' ELSE 'ok' END AS verdict,
       len(results)::INT AS n_results,
       len([e FOR e IN results IF json_type(e, '$.user') = 'OBJECT'])::INT AS n_users,
       CASE WHEN results IS NOT NULL
            THEN nullif(min(payload_id) OVER (PARTITION BY body), payload_id) END AS repeat_of
FROM responses"""

USER_SCHEMA_DRIFT = f"""
WITH RECURSIVE {_MEMBERS}
SELECT array_to_string(names, '.') AS path,
       CASE WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE replace(lower(json_type(member)), 'varchar', 'string') END AS json_type,
       count(*) AS n_users, min({to_utc_sql("fetched_at")}) AS first_seen,
       max({to_utc_sql("fetched_at")}) AS last_seen
FROM members WHERE len(names) > 0 GROUP BY ALL"""

USER_SCHEMA_INFERENCE = f"""
WITH RECURSIVE {_MEMBERS},
paths AS (
    SELECT names, count(kind) AS n_filled,
           CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
                WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
                WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
                WHEN bool_and(kind = 'ARRAY') THEN 'array'
                WHEN bool_and(kind = 'OBJECT') THEN 'struct' ELSE 'string' END AS data_type
    FROM (SELECT names, nullif(json_type(member), 'NULL') AS kind FROM members)
    WHERE len(names) > 0 GROUP BY names)
SELECT array_to_string(names, '.') AS path, data_type, n_filled FROM paths p
WHERE NOT EXISTS (
    SELECT 1 FROM paths above
    WHERE above.data_type <> 'struct' AND len(above.names) < len(p.names)
      AND above.names = p.names[:len(above.names)])"""

USER_PROVIDER_COUNTS = f"""
WITH {USERS}
SELECT gender, {email_provider_sql("email")} AS email_provider, count(*) AS count
FROM users GROUP BY ALL"""

USER_EXPORT = f"""
WITH {USERS}
SELECT * EXCLUDE (payload_id, result_pos, fetched_at, u) {AS_STORED},
       {LOCAL_LOAD_TIME} AS "current_time"
FROM users"""

USER_PUBLISH_BOTH = f"""
WITH {USERS}
SELECT nullif(gender, '') AS gender, count(*) AS counted_users, count(*) AS exported_users,
       count(DISTINCT coalesce(state, '')) AS state_folders
FROM users GROUP BY ALL"""

USER_EXPORT_PARTITION_READ = f"""
WITH {RECORDS}
SELECT nullif(state, '') AS state, city, count(*) AS n_rows, min(registered) AS first_registered,
       max(registered) AS last_registered
FROM records WHERE gender = 'female' GROUP BY ALL"""

USER_EXPORT_UPSERT = f"""
WITH {_ACCOUNTS}
SELECT * EXCLUDE (fetched_at) {AS_STORED}, {to_utc_sql("fetched_at")} AS fetched_at FROM accounts"""

USER_EXPORT_COMPACTION = f"""
WITH {RECORDS}
SELECT nullif(gender, '') AS gender, nullif(state, '') AS state, count(*) AS n_rows,
       count(DISTINCT username) AS n_usernames,
       count(DISTINCT {utc_period_start_sql("quarter", "fetched_at")}) AS files_before,
       1::BIGINT AS files_after
FROM records GROUP BY 1, 2"""

PROVIDER_COUNTS_INCREMENTAL = f"""
WITH seen AS (
    SELECT *, {utc_period_start_sql("quarter", "fetched_at")} AS quarter
    FROM user_records WHERE username <> ''),
loads AS (
    SELECT quarter AS quarter_start, lead(quarter) OVER (ORDER BY quarter) AS next_start
    FROM seen GROUP BY quarter),
counted AS (
    SELECT quarter_start, next_start, gender, {email_provider_sql("email")} AS email_provider
    FROM loads JOIN seen ON quarter <= quarter_start
    QUALIFY row_number() OVER (PARTITION BY quarter_start, username {_LATEST}) = 1)
SELECT quarter_start, gender, email_provider, count(*) FILTER (sign = 1) AS n_users,
       sum(sign)::BIGINT AS net_change
FROM (SELECT quarter_start, gender, email_provider, 1 AS sign FROM counted
      UNION ALL
      SELECT next_start, gender, email_provider, -1 FROM counted WHERE next_start IS NOT NULL)
GROUP BY ALL"""

USER_RECORD_CHECKS = """
SELECT * FROM (
    SELECT record_id, unnest([
        if(regexp_full_match(email, '[^@ ]+@[^@ ]+'), NULL, 'email'),
        if(gender IN ('female', 'male'), NULL, 'gender'),
        if(location.state <> '', NULL, 'state'),
        if(username <> '', NULL, 'username'),
        if(registered::HUGEINT * 1000000 > epoch_us(fetched_at), 'registered_in_future', NULL),
        if(dob > registered, 'born_after_registration', NULL)]) AS failed_check
    FROM user_records)
WHERE failed_check IS NOT NULL"""

USER_ADDRESS_HISTORY = f"""
WITH {RECORDS},
seen AS (
    SELECT * FROM records WHERE username <> ''
    QUALIFY row_number() OVER (PARTITION BY username, fetched_at ORDER BY record_id DESC) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY username ORDER BY fetched_at)
            - row_number() OVER (PARTITION BY username, city, state ORDER BY fetched_at) AS run
    FROM seen),
periods AS (
    SELECT username, min({to_utc_sql("fetched_at")}) AS valid_from, city, state, count(*) AS n_sightings
    FROM runs GROUP BY username, city, state, run)
SELECT username, valid_from,
       lead(valid_from) OVER (PARTITION BY username ORDER BY valid_from) AS valid_to,
       city, state, n_sightings
FROM periods"""

PROVIDER_SHARE_BY_STATE = f"""
WITH {_ACCOUNTS},
counts AS (
    SELECT state, lower(trim({email_provider_sql("email")}, ' ')) AS email_provider, count(*) AS n_users
    FROM accounts WHERE contains(email, '@') AND email_provider <> '' GROUP BY ALL)
SELECT state,
       (row_number() OVER (PARTITION BY state ORDER BY n_users DESC, email_provider))::INT
           AS provider_rank,
       email_provider, n_users, n_users / sum(n_users) OVER (PARTITION BY state) AS state_share,
       sum(n_users) OVER (PARTITION BY email_provider) / sum(n_users) OVER () AS overall_share
FROM counts QUALIFY provider_rank <= 3"""


def _local_date_sql(seconds: str) -> str:
    in_range = f"{seconds} BETWEEN epoch(DATE '1910-01-01') AND epoch(fetched_at)"
    return (
        to_local_time_sql(f"to_timestamp(CASE WHEN {in_range} THEN {seconds} END)")
        + "::DATE"
    )


REGISTRATION_COHORTS = f"""
WITH {_ACCOUNTS},
ages AS (
    SELECT gender, {_local_date_sql("registered")} AS joined, {_local_date_sql("dob")} AS born,
           year(joined) - year(born) - (strftime(joined, '%m%d') < strftime(born, '%m%d'))::INT
               AS years
    FROM accounts)
SELECT date_trunc('month', joined)::DATE AS cohort_month, gender,
       CASE WHEN born <= joined THEN (years // 10 * 10)::INT END AS age_band, count(*) AS n_users
FROM ages GROUP BY ALL"""

USER_IDENTITY_CLUSTERS = """
WITH RECURSIVE seen AS (SELECT * FROM user_records WHERE username <> ''),
contacts AS (
    SELECT username, lower(trim(email, ' ')) AS contact FROM seen WHERE contains(email, '@')
    UNION
    SELECT username, regexp_replace(phone, '[^0-9]', '', 'g') FROM seen
    WHERE regexp_matches(phone, '[1-9]')),
links AS (
    SELECT DISTINCT a.username, b.username AS other
    FROM contacts a JOIN contacts b USING (contact)),
reach AS (
    SELECT DISTINCT username, username AS other FROM seen
    UNION
    SELECT r.username, l.other FROM reach r JOIN links l ON l.username = r.other)
SELECT username, min(other) AS cluster_name, count(*) AS cluster_size FROM reach GROUP BY ALL"""

CUSTOM_FUNCTION_PROVIDERS = f"""
SELECT record_id, email, {email_provider_sql("email")} AS email_provider FROM user_records"""

USER_EXPORT_ERASURE = """
SELECT record_id, fetched_at, email, nullif(gender, '') AS gender, location.city AS city,
       nullif(location.state, '') AS state, name.last AS "last", phone, registered, username, dob
FROM user_records
QUALIFY max(fetched_at) OVER (PARTITION BY username, if(username <> '', NULL, record_id))
        >= TIMESTAMPTZ '2020-04-01 00:00:00+00'"""
