"""Test order line and date repair. The malformed lines are synthetic."""

import re
from datetime import date

from tests.support import (
    assert_same_rows,
    evaluate_column_function,
    make_landing_df,
    read_raw_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tidemill.functions import normalize_date, rescue_date
from tidemill.plans.orders import queries, queries_sql
from tidemill.plans.orders.repair import RepairableOrders, repair_day_month


def split_without_unclosed_quotes(line: str) -> list[str]:
    """Split a TSV line into fields, dropping unclosed opening quotes and keeping all others."""
    fields, pos = [], 0
    while pos <= len(line):
        if match := re.compile(r'(?:"(?:[^"]|"")*+"|(?!"))[^\t]*').match(line, pos):
            fields.append(match[0])
        pos = match.end() + 1 if match else pos + 1
    return fields


def test_quarantine_reload_matches_cleaning_manually_repaired_lines(
    spark, data_dir, tmp_path
):
    lines = read_raw_rows(data_dir, "order_lines")
    quarantined = run_sql(data_dir, queries_sql.ORDER_LINE_QUARANTINE).to_pylist()
    reasons = {row["line_id"]: row["reason"] for row in quarantined}
    split_lines = [
        split_without_unclosed_quotes(row["line"] or "")[:31] for row in lines
    ]
    date_candidates = [
        fields[18].strip('"') if len(fields) == 29 else None for fields in split_lines
    ]
    for row, fields, shifted_date in zip(
        lines,
        split_lines,
        evaluate_column_function(spark, normalize_date, date_candidates),
    ):
        if shifted_date:
            fields[14:14] = ["", ""]
            reasons.setdefault(row["line_id"], "shifted")
        row["line"] = "\t".join(fields)
    repaired_dir = write_tables(tmp_path, {"order_lines": lines})
    orders = collect_sorted_rows(
        run_sql(repaired_dir, f"WITH {queries_sql.CLEAN_LINES} FROM clean")
    )
    expected = [(line_id, reasons.get(line_id), *order) for line_id, *order in orders]
    assert_same_rows(queries.order_quarantine_reload(spark, data_dir), expected)


def test_interrupted_reload_does_not_lose_or_duplicate_lines(
    spark, output, stop_before_record
):
    base_line = "\t" * 8 + "A-B"
    shifted_line = base_line + "\t" * 6 + "3" + "\t" * 4 + "2020-01-02" + "\t" * 10
    lines = [
        base_line,
        shifted_line,
        f'"""{base_line}\t""',
        base_line + "\t" * 40,
        "remark",
        None,
    ]
    rows = [{"line_id": n, "line": line} for n, line in enumerate(lines)]
    table = RepairableOrders(spark, output)
    table.load("first", make_landing_df(spark, "order_lines", rows))
    for failure_point in ("repairable_orders", "held_lines"):
        with stop_before_record(failure_point):
            table.reload()
    for _ in range(2):
        table.reload()
        assert collect_sorted_rows(
            table.orders.read().select("line_id", "repaired_from", "no_pax")
        ) == [
            *((0, None, None), (1, "shifted", 3)),
            *((2, "open_quote", None), (3, "too_many_fields", None)),
        ]
        quarantined = table.quarantine.read().select("line_id", "line", "reason")
        assert collect_sorted_rows(quarantined) == [
            (4, "remark", "no_route"),
            (5, None, "blank"),
        ]


def test_fallback_parser_recovers_dotted_padded_and_timestamped_dates(spark):
    cases = {
        "3.6.2020": date(2020, 3, 6),
        " 15.6.20  9:30 PM ": date(2020, 6, 15),
        "٢٠٢٠-٠٦-١٥T٢٣:٥٩-12:00": date(2020, 6, 15),
        "5 OCTOBER 2020": date(2020, 10, 5),
        "Oct 5, 2020": date(2020, 10, 5),
        "31.2.2020": None,
        "2020-06-15\t": None,
        None: None,
    }
    assert evaluate_column_function(spark, rescue_date, list(cases)) == list(
        cases.values()
    )


def test_repair_day_month_corrects_only_majority_day_first_markets(spark):
    orders = [
        ("gb", "25/3/2020"),
        ("GB", "31/2/2020"),
        ("US", "3/25/20"),
        ("US", "25/3/20"),
    ]
    orders += [("", "25/3/2020")]
    rows = [
        {
            "order_id": n,
            "country_code": code,
            "departure_date": "4/3/2020",
            "return_date": return_date,
        }
        for n, (code, return_date) in enumerate(orders)
    ]
    repaired = repair_day_month(
        make_landing_df(spark, "flight_orders", rows + rows[3:])
    )
    assert collect_sorted_rows(repaired.drop("return_date")) == [
        *((n, True, date(2020, 3, 4), 1) for n in (0, 1)),
        *((n, False, date(2020, 4, 3), 0) for n in (2, 3, 4)),
    ]
