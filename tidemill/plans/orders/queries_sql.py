"""DuckDB reference SQL for the order queries, excluding approximate and model-based queries."""

from tidemill.plans.sql_fragments import (
    MISSING_MARKERS_SQL,
    ascii_digits_sql,
    acquisition_channel_sql,
    ticket_class_code_sql,
    parse_date_sql,
    fill_ticket_type_sql,
    count_legs_sql,
    parse_number_sql,
    promo_flag_sql,
    rescue_date_sql,
    normalize_time_sql,
    ticket_type_code_sql,
    to_utc_sql,
    utc_period_start_sql,
)

_TICKET_TYPE = ticket_type_code_sql(
    fill_ticket_type_sql("ticket_type", "destination_route")
)
_GATED_RETURN = f"CASE WHEN regexp_matches(return_date, '/|٠') THEN {parse_date_sql('return_date')} END"
_FIELD = r"""("(?:[^"]|"")*"(?:[^"\t][^\t]*)?|[^"\t][^\t]*|)\t"""
_QUOTED = r"""(?s)^"((?:[^"]|"")*)"([^"].*)?$"""

LINES = f"""raw_fields AS (
    SELECT *, CASE WHEN trim(line, ' ') <> '' AND regexp_full_match(line || chr(9), '(?:{_FIELD})*')
                   THEN regexp_extract_all(line || chr(9), '{_FIELD}', 1) END AS raw
    FROM order_lines),
split AS (
    SELECT *, [if(text IN ({MISSING_MARKERS_SQL}), NULL, text) FOR text IN [
        if(starts_with(field, '"'),
           replace(regexp_extract(field, '{_QUOTED}', 1), '""', '"')
               || regexp_extract(field, '{_QUOTED}', 2),
           field) FOR field IN raw]] AS f
    FROM raw_fields),
readable AS (SELECT * FROM split WHERE len(f) <= 31),
fields AS (
    SELECT line_id, f[1] AS departure_date, f[2] AS country_code, f[4] AS lanaguage_code,
           f[6] AS flight_code, f[9] AS destination_route, f[11] AS departure_loc_code,
           f[13] AS origin_loc_code, f[15] AS ticket_class, f[17] AS no_pax, f[19] AS ticket_type,
           f[22] AS departure_time, f[24] AS return_date, f[26] AS has_promo, f[27] AS country_name,
           f[28] AS acquisition_type, f[29] AS acquisition_source
    FROM readable)"""

_BOOKING_RULES = f"""
    {ticket_class_code_sql("ticket_class")} AS ticket_class, {parse_number_sql("no_pax")} AS no_pax,
    {_TICKET_TYPE} AS ticket_type, {normalize_time_sql("departure_time")} AS departure_time,
    {promo_flag_sql("has_promo")} AS has_promo"""
_ORDER_RULES = f"""{_BOOKING_RULES},
    {parse_date_sql("departure_date")} AS departure_date, lower(country_name) AS country_name,
    {acquisition_channel_sql("acquisition_type")} AS acquisition_type"""
_STRICT_RULES = f"""
    upper(country_code) AS country_code, upper(lanaguage_code) AS lanaguage_code,
    upper(flight_code) AS flight_code, upper(destination_route) AS destination_route,
    upper(departure_loc_code) AS departure_loc_code, upper(origin_loc_code) AS origin_loc_code,
    {parse_date_sql("return_date")} AS return_date"""

CLEAN_LINES = f"""{LINES},
clean AS (
    SELECT * REPLACE ({_ORDER_RULES}, {_GATED_RETURN} AS return_date)
    FROM fields WHERE destination_route IS NOT NULL)"""

ORDERS = f"""orders AS (
    SELECT * REPLACE ({_ORDER_RULES}, {_STRICT_RULES}), flight_code AS raw_code,
           {utc_period_start_sql("day", "ordered_at")} AS order_day,
           CASE WHEN regexp_full_match(destination_route, '[A-Za-z]{{3}}(-[A-Za-z]{{3}})+')
                THEN string_split(upper(destination_route), '-') END AS stops
    FROM (SELECT DISTINCT * FROM flight_orders))"""

_BOOKINGS = f"""{ORDERS},
booked AS (SELECT * FROM orders WHERE regexp_full_match(raw_code, '[A-Za-z0-9]{{6}}')),
bookings AS (
    SELECT *, min(received_at) OVER (PARTITION BY flight_code) AS first_received_at FROM booked
    QUALIFY row_number() OVER (
        PARTITION BY flight_code ORDER BY ordered_at DESC NULLS LAST, order_id DESC) = 1)"""

_MESSAGES = f"""tokens AS (
    SELECT DISTINCT message_id, received_at, [nullif(t, '') FOR t IN string_split(packed, '|')] AS f
    FROM packed_bookings),
messages AS (
    SELECT * REPLACE ({_BOOKING_RULES}, {_STRICT_RULES}) FROM (
        SELECT message_id, coalesce({parse_date_sql("f[20]")}, {parse_date_sql("f[6]")}) AS departure_date,
               f[1] AS country_code, f[3] AS lanaguage_code, f[5] AS flight_code,
               f[8] AS destination_route, f[10] AS departure_loc_code, f[12] AS origin_loc_code,
               f[14] AS ticket_class, f[16] AS no_pax, f[18] AS ticket_type,
               f[21] AS departure_time, f[23] AS return_date, f[25] AS has_promo, received_at
        FROM tokens WHERE len(f) = 25))"""

_LEGS = f"""{ORDERS},
legs AS (
    SELECT stops[i] AS from_airport, stops[i + 1] AS to_airport, count(*) AS n_legs,
           coalesce(sum(no_pax), 0)::BIGINT AS passengers
    FROM (SELECT stops, no_pax, generate_subscripts(stops, 1) AS i FROM orders)
    WHERE from_airport <> to_airport GROUP BY ALL)"""

_PASSENGERS = "coalesce(sum(no_pax), 0)::BIGINT AS passengers"

ORDER_FIELDS = f"WITH {LINES} SELECT * FROM fields"

CLEAN_ORDERS = f"WITH {CLEAN_LINES} SELECT * EXCLUDE (line_id) FROM clean"

CLEAN_ORDERS_STRICT = f"""
SELECT * EXCLUDE (ordered_at, received_at) REPLACE ({_ORDER_RULES}, {_STRICT_RULES})
FROM flight_orders WHERE destination_route IS NOT NULL AND ticket_type IS DISTINCT FROM '6ab'"""

PACKED_BOOKINGS_TO_JSON = (
    f"WITH {_MESSAGES} SELECT * EXCLUDE (received_at) FROM messages"
)

ORDER_TICKET_TYPES = f"""
SELECT order_id, {count_legs_sql("destination_route")} AS legs,
       coalesce(ticket_type IS NULL AND legs > 0, false) AS was_filled,
       {_TICKET_TYPE} AS ticket_type
FROM flight_orders"""

ORDER_TICKET_CLASSES = f"""
SELECT ticket_class AS raw_value, {ticket_class_code_sql("ticket_class")} AS ticket_class, count(*) AS n_rows
FROM flight_orders GROUP BY ALL"""

ORDER_PROMO_FLAGS = f"""
SELECT has_promo AS raw_value, {promo_flag_sql("has_promo")} AS has_promo, count(*) AS n_rows
FROM flight_orders GROUP BY ALL"""

ORDER_CHANNELS = f"""
SELECT acquisition_type AS raw_value, {acquisition_channel_sql("acquisition_type")} AS channel,
       count(*) AS n_rows
FROM flight_orders GROUP BY ALL"""

ORDER_DATES = f"""
SELECT order_id, {parse_date_sql("departure_date")} AS departure_date, {_GATED_RETURN} AS return_date,
       {parse_date_sql("return_date")} AS return_date_ungated
FROM flight_orders"""

ORDER_TIMES = f"SELECT order_id, {normalize_time_sql('departure_time')} AS departure_time FROM flight_orders"

CUSTOM_FUNCTION_ROUTE_LEGS = f"""
SELECT {count_legs_sql("destination_route")} AS legs, count(*) AS n_rows,
       count(DISTINCT destination_route) AS n_routes
FROM flight_orders GROUP BY ALL"""

ORDER_COUNTRY_NAME_REPAIR = f"""
WITH {ORDERS},
usual AS (
    SELECT country_code, country_name AS usual FROM orders
    WHERE country_code <> '' AND country_name IS NOT NULL GROUP BY country_code, country_name
    QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, country_name) = 1)
SELECT order_id, country_code, coalesce(usual, country_name) AS country_name,
       CASE WHEN orders.country_name IS NULL AND usual IS NOT NULL THEN 'filled'
            WHEN orders.country_name <> usual THEN 'replaced' ELSE 'kept' END AS repair
FROM orders LEFT JOIN usual USING (country_code)"""

ORDER_LINE_QUARANTINE = f"""
WITH {LINES}
SELECT line_id, file_name, line_no,
       CASE WHEN coalesce(trim(line, ' '), '') = '' THEN 'blank' WHEN f IS NULL THEN 'open_quote'
            WHEN len(f) > 31 THEN 'too_many_fields' WHEN f[9] IS NULL THEN 'no_route' END AS reason,
       len(f)::INT AS n_fields, line
FROM split WHERE reason IS NOT NULL"""

ORDER_FILE_AUDIT = f"""
WITH {LINES},
checked AS (
    SELECT *, len(f) <= 31 AND f[9] IS NOT NULL AS kept,
           line_id > min(line_id) OVER (PARTITION BY line) AS repeated
    FROM split)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (kept) AS n_kept,
       count(*) FILTER (kept AND len(f) < 31) AS n_padded,
       count(*) FILTER (kept AND repeated) AS n_repeated,
       n_kept > 0 AND n_repeated = n_kept AS is_resend,
       max({to_utc_sql("received_at")}) AS last_received_at
FROM checked GROUP BY file_name"""

ORDER_COLUMN_PROFILE = f"""
WITH {LINES},
counts AS (
    SELECT i::INT AS field_pos, f[i + 1] AS v, count(*) AS n
    FROM (SELECT f, unnest(range(31)) AS i FROM readable) WHERE v IS NOT NULL GROUP BY ALL),
typed AS (
    SELECT *, {parse_number_sql("v")} AS as_integer, {parse_date_sql("v")} AS as_date, {normalize_time_sql("v")} AS as_time
    FROM counts)
SELECT field_pos, coalesce(sum(n), 0)::BIGINT AS n_filled, count(v) AS n_distinct,
       max(length(v))::INT AS max_length, first(v ORDER BY n DESC, v) AS top_value,
       coalesce(max(n), 0) AS top_count,
       CASE WHEN count(v) = 0 THEN 'empty'
            WHEN 5 * sum(n) FILTER (as_integer IS NOT NULL) >= 4 * sum(n) THEN 'integer'
            WHEN 5 * sum(n) FILTER (as_date IS NOT NULL) >= 4 * sum(n) THEN 'date'
            WHEN 5 * sum(n) FILTER (as_time IS NOT NULL) >= 4 * sum(n) THEN 'time'
            ELSE 'text' END AS guessed_type
FROM (SELECT range::INT AS field_pos FROM range(31)) LEFT JOIN typed USING (field_pos)
GROUP BY field_pos"""

_CLEANED_VALUES = {
    "departure_date": parse_date_sql("departure_date"),
    "return_date": _GATED_RETURN,
    "departure_time": normalize_time_sql("departure_time"),
    "ticket_type": _TICKET_TYPE,
    "ticket_class": ticket_class_code_sql("ticket_class"),
    "acquisition_type": acquisition_channel_sql("acquisition_type"),
    "no_pax": parse_number_sql("no_pax"),
}
_CELLS = " UNION ALL ".join(
    f"SELECT received_at, '{name}' AS column_name, {name} AS raw, ({value}) IS NULL AS is_null "
    "FROM flight_orders"
    for name, value in _CLEANED_VALUES.items()
)

ORDER_CLEANING_LOSSES = f"""
WITH counts AS (
    SELECT {utc_period_start_sql("month", "received_at")} AS received_month, column_name, raw,
           count(raw) AS given, count(raw) FILTER (is_null) AS lost
    FROM ({_CELLS}) GROUP BY ALL)
SELECT received_month, column_name, sum(given)::BIGINT AS n_given, sum(lost)::BIGINT AS n_lost,
       first(raw ORDER BY lost DESC, raw) FILTER (lost > 0) AS top_lost_value
FROM counts GROUP BY ALL"""

ORDER_CONSISTENCY_CHECKS = f"""
WITH {ORDERS}
SELECT * FROM (
    SELECT order_id, unnest([
        if(stops IS NULL, 'route_shape', NULL),
        if(departure_loc_code <> stops[1], 'start_mismatch', NULL),
        if(NOT list_contains(stops[2:], origin_loc_code), 'arrival_off_route', NULL),
        if(ticket_type = 3 AND stops[-1] <> stops[1], 'return_not_closed', NULL),
        if(return_date < departure_date, 'returns_before_departure', NULL),
        if(departure_date < order_day, 'departs_before_order', NULL)]) AS failed_check
    FROM orders)
WHERE failed_check IS NOT NULL"""

ORDER_VALUE_DRIFT = f"""
WITH orders AS (
    SELECT DISTINCT order_id, {utc_period_start_sql("month", "received_at")} AS month, country_code,
           ticket_class, ticket_type, has_promo, acquisition_type, acquisition_source
    FROM flight_orders),
months AS (
    SELECT month, lead(month) OVER (ORDER BY month) AS next_month, count(*) AS total
    FROM orders GROUP BY month),
shares AS (
    SELECT *, n / total AS share, month = min(month) OVER (PARTITION BY column_name, v) AS is_new
    FROM (SELECT month, column_name, v, count(*) AS n
          FROM orders UNPIVOT INCLUDE NULLS (v FOR column_name IN (
              country_code, ticket_class, ticket_type, has_promo, acquisition_type,
              acquisition_source))
          GROUP BY ALL)
    JOIN months USING (month)),
changes AS (
    SELECT month, column_name, abs(sum(share)) AS change, sum(n_new) AS n_new
    FROM (SELECT month, column_name, v, share, if(is_new, n, NULL) AS n_new FROM shares
          UNION ALL SELECT next_month, column_name, v, -share, NULL FROM shares)
    GROUP BY month, column_name, v)
SELECT month AS received_month, column_name, sum(change) / 2 AS distance,
       count(n_new) AS n_new_values, coalesce(sum(n_new), 0)::BIGINT AS n_new_orders
FROM changes WHERE month > (SELECT min(month) FROM months) GROUP BY ALL"""

ORDER_INCREMENTAL_LOAD = f"""
WITH {CLEAN_LINES}
SELECT file_name,
       CASE WHEN max({to_utc_sql("received_at")}) < DATE '2020-07-01' THEN 1
            WHEN max({to_utc_sql("received_at")}) < DATE '2021-01-01' THEN 2 ELSE 3 END AS load_run,
       count(destination_route) AS n_orders, {_PASSENGERS}
FROM order_lines LEFT JOIN clean USING (line_id) GROUP BY file_name"""

ORDER_MONTH_BACKFILL = f"""
WITH {LINES},
dates AS (
    SELECT {parse_date_sql("departure_date")} AS day, {_GATED_RETURN} AS gated,
           {parse_date_sql("return_date")} AS ungated
    FROM fields WHERE destination_route IS NOT NULL)
SELECT date_trunc('month', day)::DATE AS departure_month, count(*) AS n_orders,
       count(gated) AS n_returns_before,
       count(if(day BETWEEN DATE '2020-06-01' AND DATE '2020-08-31', ungated, gated))
           AS n_returns_after
FROM dates GROUP BY ALL"""

BOOKING_UPSERT = f"""
WITH {_BOOKINGS}
SELECT flight_code, order_id, {to_utc_sql("ordered_at")} AS ordered_at, destination_route, departure_date,
       ticket_class, no_pax, {to_utc_sql("first_received_at")} AS first_received_at
FROM bookings"""

BOOKING_AMENDMENTS = f"""
WITH {_BOOKINGS},
cells AS (
    SELECT order_id, ordered_at, flight_code,
           unnest(['destination_route', 'departure_date', 'ticket_class', 'no_pax']) AS column_name,
           unnest([destination_route, departure_date::TEXT, ticket_class::TEXT, no_pax::TEXT])
               AS new_value
    FROM booked)
SELECT order_id, column_name, flight_code, lag(order_id) OVER history AS previous_order_id,
       lag(new_value) OVER history AS old_value, new_value
FROM cells
WINDOW history AS (PARTITION BY flight_code, column_name ORDER BY ordered_at NULLS FIRST, order_id)
QUALIFY previous_order_id IS NOT NULL AND old_value IS DISTINCT FROM new_value"""

_DIFFERENCES = ", ".join(
    f"if(o.{name} IS DISTINCT FROM m.{name}, '{name}', NULL)"
    for name in ("departure_date", "destination_route", "no_pax", "ticket_class")
)

BOOKING_FEED_RECONCILIATION = f"""
WITH {_BOOKINGS}, {_MESSAGES},
told AS (
    SELECT * FROM messages WHERE regexp_full_match(flight_code, '[A-Z0-9]{{6}}')
    QUALIFY row_number() OVER (
        PARTITION BY flight_code ORDER BY received_at DESC, message_id DESC) = 1),
compared AS (
    SELECT flight_code, order_id, message_id, concat_ws(',', {_DIFFERENCES}) AS names
    FROM bookings o FULL JOIN told m USING (flight_code))
SELECT flight_code, order_id, message_id,
       CASE WHEN message_id IS NULL THEN 'only_orders' WHEN order_id IS NULL THEN 'only_packed'
            WHEN names = '' THEN 'same' ELSE 'different' END AS outcome,
       if(outcome IN ('same', 'different'), names, NULL) AS differences
FROM compared"""

ROUTE_MONTHLY_DEMAND = f"""
WITH {_BOOKINGS},
demand AS (
    SELECT destination_route, date_trunc('month', departure_date)::DATE AS departure_month,
           count(*) AS n_bookings, {_PASSENGERS}
    FROM bookings WHERE destination_route IS NOT NULL AND departure_date IS NOT NULL GROUP BY ALL)
SELECT d.*, d.passengers - coalesce(p.passengers, 0) AS passenger_change,
       d.n_bookings / sum(d.n_bookings) OVER (PARTITION BY d.departure_month) AS month_share
FROM demand d LEFT JOIN demand p ON p.destination_route = d.destination_route
    AND p.departure_month = d.departure_month - INTERVAL 1 MONTH"""

TOP_ROUTES_BY_COUNTRY = f"""
WITH {CLEAN_LINES}
SELECT country_name,
       (row_number() OVER (PARTITION BY country_name ORDER BY count(*) DESC, destination_route))
           ::INT AS route_rank,
       destination_route, count(*) AS n_orders, {_PASSENGERS},
       count(*) / sum(count(*)) OVER (PARTITION BY country_name) AS country_share
FROM clean GROUP BY country_name, destination_route QUALIFY route_rank <= 5"""

CHANNEL_PROMO_CUBE = f"""
WITH {ORDERS}
SELECT grouping(acquisition_type, ticket_class, ticket_type)::INT AS rolled_up,
       acquisition_type AS channel, ticket_class, ticket_type, count(*) AS n_orders,
       count(DISTINCT raw_code) AS n_codes, avg(has_promo) AS promo_rate
FROM orders WHERE destination_route IS NOT NULL
GROUP BY CUBE (acquisition_type, ticket_class, ticket_type) HAVING count(*) > 0"""

CABIN_MIX_BY_COUNTRY = f"""
WITH {ORDERS}
SELECT country_code, lanaguage_code, count(*) FILTER (ticket_class = 1) AS n_first,
       count(*) FILTER (ticket_class = 2) AS n_business,
       count(*) FILTER (ticket_class = 3) AS n_premium,
       count(*) FILTER (ticket_class = 4) AS n_economy,
       count(*) FILTER (ticket_class IS NULL) AS n_unknown,
       (n_first + n_business) / nullif(count(ticket_class), 0) AS front_share
FROM orders WHERE destination_route IS NOT NULL GROUP BY country_code, lanaguage_code"""

DAILY_ORDER_SPIKES = f"""
WITH {ORDERS},
days AS (
    SELECT country_code,
           unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE
               AS order_day
    FROM orders GROUP BY country_code),
series AS (
    SELECT d.country_code, d.order_day, count(order_id) AS n_orders
    FROM days d LEFT JOIN orders o
        ON o.country_code IS NOT DISTINCT FROM d.country_code AND o.order_day = d.order_day
    GROUP BY ALL)
SELECT *, CASE WHEN count(*) OVER earlier = 28 THEN avg(n_orders) OVER earlier END AS baseline,
       coalesce(n_orders >= 5 AND n_orders > 2 * baseline, false) AS is_spike
FROM series WINDOW earlier AS (
    PARTITION BY country_code ORDER BY order_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)"""

STAY_LENGTH_PERCENTILES = f"""
WITH {ORDERS}
SELECT origin_loc_code AS arrival_airport, ticket_class, count(*) AS n_orders,
       avg(days) AS mean_days, list_sort(list(days))[(count(*) + 1) // 2] AS median_days,
       list_sort(list(days))[(9 * count(*) + 9) // 10] AS p90_days
FROM (SELECT *, (return_date - departure_date)::INT AS days FROM orders)
WHERE days >= 0 GROUP BY origin_loc_code, ticket_class"""

PASSENGERS_AWAY_BY_DAY = f"""
WITH {_BOOKINGS}
SELECT origin_loc_code AS arrival_airport, away_day, count(*) AS n_bookings, {_PASSENGERS}
FROM (SELECT *, unnest(range(departure_date, return_date, INTERVAL 1 DAY))::DATE AS away_day
      FROM bookings
      WHERE origin_loc_code IS NOT NULL AND return_date - departure_date BETWEEN 1 AND 365)
GROUP BY ALL"""

BOOKING_LEAD_CURVE = f"""
WITH {ORDERS},
leads AS (
    SELECT date_trunc('month', departure_date)::DATE AS departure_month, ticket_class,
           (departure_date - order_day)::INT AS lead_days, count(*) AS n_orders
    FROM orders WHERE lead_days >= 0 GROUP BY ALL)
SELECT *,
       (sum(n_orders) OVER (PARTITION BY departure_month, ticket_class ORDER BY lead_days DESC))
           ::BIGINT AS n_so_far,
       n_so_far / sum(n_orders) OVER (PARTITION BY departure_month, ticket_class) AS share_so_far
FROM leads"""

LEG_TRAFFIC = f"""
WITH {_LEGS}
SELECT l.*, coalesce(back.n_legs, 0) AS n_legs_back
FROM legs l LEFT JOIN legs back
    ON back.from_airport = l.to_airport AND back.to_airport = l.from_airport"""

AIRPORT_FEWEST_LEGS = f"""
WITH RECURSIVE {_LEGS},
hubs AS (
    SELECT from_airport AS hub FROM legs GROUP BY hub ORDER BY sum(n_legs) DESC, hub LIMIT 10),
ways (hub, airport, fewest_legs, previous_airport) USING KEY (hub, airport) AS (
    SELECT hub, hub, 0, NULL::TEXT FROM hubs
    UNION ALL
    SELECT hub, to_airport, min(fewest_legs) + 1, min(airport)
    FROM ways w JOIN legs ON from_airport = airport
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.ways seen WHERE seen.hub = w.hub AND seen.airport = to_airport)
    GROUP BY hub, to_airport)
SELECT * FROM ways"""

CLEAN_ORDERS_DATE_RESCUE = f"""
WITH {CLEAN_LINES},
again AS (
    SELECT line_id, {rescue_date_sql("departure_date")} AS leaves,
           CASE WHEN regexp_matches(return_date, '/|٠')
                THEN {rescue_date_sql("return_date")} END AS comes_back
    FROM fields)
SELECT clean.* REPLACE (leaves AS departure_date, comes_back AS return_date),
       (leaves IS DISTINCT FROM clean.departure_date)::INT
           + (comes_back IS DISTINCT FROM clean.return_date)::INT AS n_rescued
FROM clean JOIN again USING (line_id)"""

ORDER_DAY_MONTH_REPAIR = rf"""
WITH cells AS (
    SELECT order_id, nullif(upper(country_code), '') AS market, unnest([true, false]) AS outward,
           unnest([departure_date, return_date]) AS raw
    FROM (SELECT DISTINCT * FROM flight_orders)),
readings AS (
    SELECT *, {parse_date_sql("raw")} AS day,
           CASE WHEN day IS NOT NULL AND regexp_matches({ascii_digits_sql("raw")}, '^\d\d?/')
                THEN string_split({ascii_digits_sql("raw")}, '/')::INT[] END AS numbers
    FROM cells),
voted AS (
    SELECT *, market IS NOT NULL AND count(*) FILTER (numbers[1] > 12) OVER (PARTITION BY market)
                  > count(*) FILTER (numbers[2] > 12) OVER (PARTITION BY market) AS day_first
    FROM readings),
repaired AS (
    SELECT *, CASE WHEN day_first AND numbers[1] <= 12 AND numbers[2] <= 12
                   THEN make_date(year(day), numbers[2], numbers[1]) ELSE day END AS final_day
    FROM voted)
SELECT order_id, day_first, max(final_day) FILTER (outward) AS departure_date,
       max(final_day) FILTER (NOT outward) AS return_date,
       (count(*) FILTER (final_day <> day))::INT AS n_changed
FROM repaired GROUP BY order_id, day_first"""
