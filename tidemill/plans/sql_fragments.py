"""DuckDB SQL fragments for the column transformations, shared by the `queries_sql` modules.

Those modules define each query's expected result on an independent engine, favouring simplicity
over scalability. Tests compare the Spark output against them; no job runs them.
"""

from tidemill.functions.rules import MISSING_MARKERS

LOCAL_LOAD_TIME = "TIMESTAMP '2021-03-11 11:14:39'"
MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)

# Each entry is (regex, strptime format, whether the year has two digits).
_DATE_FORMATS = (
    (r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d", False),
    (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y", False),
    (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y", False),
    (r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d", False),
    (r"\d\d?/\d\d?/\d\d", "%m/%d/%Y", True),
    (r"\d\d?/\d\d?/\d\d", "%d/%m/%Y", True),
    (r"\d{8}", "%Y%m%d", False),
    (r"\d\d[A-Za-z]{3}\d\d", "%d%b%Y", True),
    (r"[A-Za-z]+ \d\d?, \d{4}", "%B %d, %Y", False),
)
_RESCUE_FORMATS = (
    (r"\d{4}\.\d\d?\.\d\d?", "%Y.%m.%d", False),
    (r"\d\d?\.\d\d?\.\d{4}", "%m.%d.%Y", False),
    (r"\d\d?\.\d\d?\.\d{4}", "%d.%m.%Y", False),
    (r"\d\d?-\d\d?-\d{4}", "%m-%d-%Y", False),
    (r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y", False),
    (r"\d\d?\.\d\d?\.\d\d", "%m.%d.%Y", True),
    (r"\d\d?\.\d\d?\.\d\d", "%d.%m.%Y", True),
    (r"\d\d?-[A-Za-z]{3}-\d{4}", "%d-%b-%Y", False),
    (r"\d\d?-[A-Za-z]{3}-\d\d", "%d-%b-%Y", True),
    (r"\d\d? [A-Za-z]{3} \d{4}", "%d %b %Y", False),
    (r"\d\d? [A-Za-z]+ \d{4}", "%d %B %Y", False),
    (r"[A-Za-z]{3} \d\d?, \d{4}", "%b %d, %Y", False),
)


def ascii_digits_sql(text: str) -> str:
    """Build SQL that converts Arabic-Indic and Persian digits to ASCII."""
    return f"translate({text}, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789')"


def parse_date_sql(text: str, formats: tuple = _DATE_FORMATS) -> str:
    """Build SQL that parses a date using the first matching format."""
    with_century = r"regexp_replace(t, '(\d\d)$', '20\1')"
    parse_attempts = ", ".join(
        f"CASE WHEN regexp_full_match(t, '{regex}') "
        f"THEN try_strptime({with_century if two_digit_year else 't'}, '{date_format}') END"
        for regex, date_format, two_digit_year in formats
    )
    dates = f"[coalesce({parse_attempts})::DATE FOR t IN [{ascii_digits_sql(text)}]]"
    return f"([d FOR d IN {dates} IF year(d) > 0])[1]"


def rescue_date_sql(text: str) -> str:
    """Build SQL that strips padding and any time suffix, then tries every known date format."""
    date_text = rf"regexp_replace(trim({ascii_digits_sql(text)}, ' '), '(?s)(T| +)\d\d?:\d\d.*', '')"
    return parse_date_sql(date_text, _DATE_FORMATS + _RESCUE_FORMATS)


def normalize_time_sql(text: str) -> str:
    """Build SQL that normalises a time of day to zero-padded HH:MM:SS."""
    ascii_text = ascii_digits_sql(text)
    return (
        rf"CASE WHEN regexp_full_match({ascii_text}, '([01]?\d|2[0-3])(:[0-5]?\d){{2}}') "
        f"THEN strftime(try_strptime({ascii_text}, '%H:%M:%S'), '%H:%M:%S') END"
    )


def parse_number_sql(text: str) -> str:
    """Build SQL that parses one to nine ASCII digits as an integer."""
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,9}}') THEN TRY_CAST({text} AS INT) END"


def count_legs_sql(route: str) -> str:
    """Build SQL that counts a route's legs by counting its dashes."""
    return f"(length({route}) - length(replace({route}, '-', '')))::INT"


def fill_ticket_type_sql(text: str, route: str) -> str:
    """Build SQL that infers a missing ticket type from the route's leg count."""
    legs = count_legs_sql(route)
    return (
        f"coalesce({text}, CASE WHEN {legs} = 1 THEN 'one way' WHEN {legs} = 2 THEN 'return' "
        f"WHEN {legs} > 2 THEN 'multicity' END)"
    )


def ticket_type_code_sql(text: str) -> str:
    """Build SQL that maps a ticket type to its numeric code."""
    return (
        f"CASE WHEN {text} ILIKE '%multi%' THEN 1 WHEN {text} ILIKE '%one%' THEN 2 "
        f"WHEN {text} ILIKE '%return%' THEN 3 END"
    )


def ticket_class_code_sql(text: str) -> str:
    """Build SQL that maps a cabin class to its numeric code."""
    return (
        f"coalesce(list_position(['F', 'J', 'W', 'Y'], left({text}, 1)), "
        f"CASE WHEN {text} ILIKE '%first%' THEN 1 WHEN {text} ILIKE '%business%' THEN 2 "
        f"WHEN {text} ILIKE '%economy%' THEN 4 END)"
    )


def promo_flag_sql(text: str) -> str:
    """Build SQL that derives the 0/1 promotion flag."""
    return (
        rf"(regexp_full_match({text}, '[A-Z0-9]*\n?') "
        f"OR contains({text}, 'special') OR contains({text}, 'skywards'))::INT"
    )


def acquisition_channel_sql(text: str) -> str:
    """Build SQL that maps a marketing medium to its acquisition channel."""
    return (
        f"CASE WHEN contains({text}, 'none') OR contains({text}, 'not') THEN NULL "
        f"WHEN {text} ILIKE '%mail%' THEN 'email' WHEN {text} ILIKE '%social%' THEN 'social_media' "
        rf"WHEN NOT regexp_full_match({text}, '\p{{N}}+') THEN lower({text}) END"
    )


def email_provider_sql(email: str) -> str:
    """Build SQL that extracts the text after the last '@'."""
    return f"string_split({email}, '@')[-1]"


def to_utc_sql(timestamp: str) -> str:
    """Build SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def utc_period_start_sql(period: str, timestamp: str) -> str:
    """Build SQL that truncates a timestamp to the start date of its UTC day, month or quarter."""
    return f"date_trunc('{period}', {to_utc_sql(timestamp)})::DATE"


def to_local_time_sql(timestamp: str) -> str:
    """Build SQL that converts a timestamp to local time in the publishing time zone."""
    return f"timezone('Asia/Kuala_Lumpur', {timestamp})"


def row_style_sql(index: str) -> str:
    """Build SQL that alternates the CSS background of report rows."""
    return f"if({index} % 2 = 0, 'background-color:#ccc', 'background-color:#fff')"
