"""DuckDB SQL equivalents of the closure queries. Queries that parse HTML have no SQL equivalent."""

from tidemill.plans.sql_fragments import LOCAL_LOAD_TIME, parse_date_sql, row_style_sql

_BANKS = f"""banks AS (
    SELECT cert, lower(bank_name) AS name, upper(state) AS state, lower(acquirer) AS acquirer,
           acquirer AS owner, {parse_date_sql("closing_date")} AS closed_on
    FROM bank_closures WHERE cert IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cert ORDER BY listed_at DESC, entry_id DESC) = 1)"""

BANK_REPORT_SORTED = f"""
SELECT *, {row_style_sql("row_idx")} AS row_style FROM (
    SELECT row_number() OVER (ORDER BY state NULLS LAST, city DESC NULLS LAST, entry_id) - 1
               AS row_idx,
           entry_id, bank_name AS bank_nm, city, state, closing_date AS close_dt,
           {LOCAL_LOAD_TIME} AS current_tmstmp
    FROM bank_closures WHERE state IS NULL OR state NOT IN ('NE', 'KS', 'FL'))"""

BANK_CLOSURES_ROLLUP = f"""
WITH {_BANKS}
SELECT CASE grouping(state, closing_year) WHEN 0 THEN 'state_year' WHEN 1 THEN 'state' ELSE 'all'
       END AS grain,
       state, closing_year, count(*) AS n_banks, count(*) - count(acquirer) AS n_unsold,
       count(DISTINCT acquirer) AS n_acquirers
FROM (SELECT *, year(closed_on)::INT AS closing_year FROM banks)
GROUP BY ROLLUP (state, closing_year) HAVING count(*) > 0"""

TOP_ACQUIRERS_BY_STATE = f"""
WITH {_BANKS}
SELECT state,
       (row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, acquirer))::INT
           AS acquirer_rank,
       acquirer, count(*) AS n_banks,
       count(*) / sum(count(*)) OVER (PARTITION BY state) AS state_share,
       min(closed_on) AS first_closing, max(closed_on) AS last_closing
FROM banks WHERE acquirer IS NOT NULL GROUP BY state, acquirer QUALIFY acquirer_rank <= 3"""

ACQUIRER_BUYING_WAVES = f"""
WITH {_BANKS},
gaps AS (
    SELECT *, closed_on - lag(closed_on) OVER (PARTITION BY acquirer ORDER BY closed_on) AS gap
    FROM banks WHERE acquirer IS NOT NULL AND closed_on IS NOT NULL),
waves AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY acquirer ORDER BY closed_on) AS wave
    FROM gaps)
SELECT acquirer, min(closed_on) AS wave_start, max(closed_on) AS wave_end, count(*) AS n_banks,
       count(DISTINCT state) AS n_states
FROM waves GROUP BY acquirer, wave HAVING count(*) >= 2"""

# DuckDB measures edit distance in bytes, so each pair is re-encoded with one byte per character.
BANK_NAME_NEAR_MATCHES = """
WITH names AS (
    SELECT upper(state) AS state, lower(bank_name) AS name, list(cert) AS certs
    FROM bank_closures WHERE state IS NOT NULL AND bank_name IS NOT NULL GROUP BY ALL),
pairs AS (
    SELECT a.state, a.name AS name_a, b.name AS name_b, list_has_any(a.certs, b.certs) AS same_cert,
           list_distinct(regexp_extract_all(a.name || b.name, '(?s).')) AS alphabet
    FROM names a JOIN names b ON a.state = b.state AND a.name < b.name
    WHERE abs(length(a.name) - length(b.name)) <= 2 AND levenshtein(a.name, b.name) <= 8),
respelt AS (
    SELECT *, [
        coalesce(array_to_string(
            [chr(list_position(alphabet, c)) FOR c IN regexp_extract_all(name, '(?s).')], ''), '')
        FOR name IN [name_a, name_b]] AS spellings
    FROM pairs)
SELECT state, name_a, name_b, levenshtein(spellings[1], spellings[2])::INT AS distance, same_cert
FROM respelt WHERE distance <= 2"""

BANK_SUCCESSOR_CHAINS = f"""
WITH RECURSIVE {_BANKS},
successors AS (
    SELECT a.cert, first(b.cert ORDER BY b.closed_on, b.cert) AS successor
    FROM banks a JOIN banks b ON b.name = a.acquirer AND b.closed_on > a.closed_on GROUP BY a.cert),
walks AS (
    SELECT cert, cert AS last_cert, 0 AS n_steps FROM banks
    UNION ALL
    SELECT w.cert, s.successor, n_steps + 1 FROM walks w JOIN successors s ON s.cert = w.last_cert)
SELECT w.*, b.owner AS final_owner FROM walks w JOIN banks b ON b.cert = w.last_cert
WHERE w.last_cert NOT IN (SELECT cert FROM successors)"""
