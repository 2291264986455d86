"""Small landing tables covering edge cases: ties, nulls, hot keys and malformed text.

All names, addresses and malformed documents are synthetic test data.
"""

import json
import random
from datetime import timedelta

from tests.support import utc_datetime
from tidemill.plans.banks.pages import BANK_HEADERS
from tidemill.plans.orders.cleaning import ORDER_POSITIONS

DATES = [
    *(
        "2020-06-01",
        "2020-8-31",
        "6/7/2020",
        "13/7/2020",
        "7/9/20",
        "31/5/20",
        "2020/9/1",
    ),
    *(
        "20200704",
        "05jul20",
        "JULY 9, 2020",
        "٢٠٢٠-٠٧-٠٢",
        "۷/۱۵/۲۰۲۰",
        "2021-07-01",
        "2/29/2020",
    ),
    *(
        "2/30/2020",
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
        "5.7.2020",
        "28.7.2020",
    ),
    *(" 2020-07-01", "2020-07-01T00:00", "Jul 9, 2020", "", None),
]
ORDER_VALUES = {
    "departure_date": DATES,
    "country_code": ["GB", "GB", "GB", "gb", "NA", "fr", "", " GB", None],
    "lanaguage_code": ["EN", "en", "", None],
    "flight_code": ["HOT111"] * 8
    + ["hot111", "AAA222", "BBB333", "CCC444", "PENDING", "", None],
    "destination_route": [
        *["AAA-BBB-AAA"] * 6,
        *(
            "aaa-bbb",
            "BBB-CCC-DDD",
            "DDD-EEE-FFF-GGG-HHH-III-JJJ",
            "AAA-AAA",
            "AAA-BBB-AAA-BBB",
        ),
        *("XXX-YYY", "AAA", "AAA–BBB", "AAA - BBB", "AAA-BBB\n", "-", "", None),
    ],
    "departure_loc_code": ["AAA", "aaa", "BBB", "", None],
    "origin_loc_code": ["BBB", "BBB", "bbb", "AAA", "", None],
    "ticket_class": [
        "YY",
        "Y",
        "J",
        "F",
        "W",
        "economy",
        "Economy/Business",
        "yy",
        "",
        None,
    ],
    "no_pax": [
        "1",
        "2",
        "03",
        "0",
        "999999999",
        "1234567890",
        "-1",
        "2.0",
        "٢",
        "2\n",
        "",
        None,
    ],
    "ticket_type": ["Return", "ONE WAY", "multi", "None", "6ab", "6AB", "", None, None],
    "departure_time": [
        "20:08:51",
        "8:5:3",
        "٢٠:0۸:٥",
        "24:00:00",
        "8:08:51 PM",
        "",
        None,
    ],
    "return_date": DATES,
    "has_promo": [
        "No-Voucher",
        "No-Voucher",
        "FLY15",
        "FLY15\n",
        "FLY15\r",
        "a-special",
        "",
        None,
    ],
    "country_name": ["Albion", "ALBION", "Érin", "érin", "", None],
    "acquisition_type": [
        "(none)",
        "None",
        "E-Mail",
        "PaidSocial",
        "CPC",
        "¾",
        "2.5",
        "",
        None,
    ],
    "acquisition_source": [
        "(direct)",
        "(direct)",
        'say "hi"',
        "a\tb",
        "é\\",
        "x" * 3000,
        "",
        None,
    ],
}
STATES = ["main", "main", "main", "07", "a/b=c%2F", "it's {x}*", "île ", "", None]
EMAILS = [
    "a@big.test",
    "b@big.test",
    " A@BIG.test ",
    "c@d@small.test",
    "nobody",
    "e@",
    "",
    None,
]
BANK_NAMES = [
    *(
        f"{prefix} National Bank"
        for prefix in ("Ada", "Adda", "Ida", "Édá", "Adam", "Zed", "ZED", "A")
    ),
    *(
        "Ada National Bnak",
        "Ada Nationl Bank",
        "O'Neil <&> Sons",
        "ab",
        "b",
        "😀b",
        "",
        None,
    ),
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for each landing table."""
    rng = random.Random(7)
    feed = _make_order_feed(rng)
    return {
        "flight_orders": feed,
        "order_lines": _make_export_lines(rng),
        "packed_bookings": _make_messages(rng, feed),
        "user_payloads": _make_responses(rng),
        "user_records": _records(rng),
        "bank_pages": _make_pages(rng),
        "bank_closures": _make_closures(rng),
    }


def _random_timestamp(rng: random.Random):
    """Return a timestamp at or near an hour, day or quarter boundary."""
    boundaries = [
        utc_datetime(2020, 3, 8, 5, 30),
        utc_datetime(2020, 7, 1),
        utc_datetime(2020, 8, 20),
        utc_datetime(2020, 11, 1, 4),
        utc_datetime(2021, 1, 1),
    ]
    offsets = [0, 0, -1e-6, 0.5, 3600, -3600, 3600.000001, 86_400, -86_400.000001]
    return rng.choice(boundaries) + timedelta(seconds=rng.choice(offsets))


def _random_ids(rng: random.Random, count: int) -> list[int]:
    return sorted(rng.sample(range(-(2**40), 2**61), count))


def _make_order(rng: random.Random) -> dict:
    order = {name: rng.choice(values) for name, values in ORDER_VALUES.items()}
    if rng.random() < 0.4:
        order["flight_code"] = f"K{rng.randrange(90):05d}"
    return order


def _make_order_feed(rng: random.Random) -> list[dict]:
    orders = [
        _make_order(rng)
        | {"ordered_at": _random_timestamp(rng) if rng.random() < 0.9 else None}
        for _ in range(300)
    ]
    orders += rng.sample(orders, 30)
    rows = [
        order | {"order_id": order_id, "received_at": _random_timestamp(rng)}
        for order_id, order in zip(_random_ids(rng, len(orders)), orders)
    ]
    return rows + rng.sample(rows, 20) + rows[:1] * 100


def _to_export_fields(order: dict) -> list[str]:
    return [order.get(ORDER_POSITIONS.get(position)) or "" for position in range(31)]


def _make_export_lines(rng: random.Random) -> list[dict]:
    lines = [None, "", "   ", "\t", "# remark", '"', '""', '"a""', '"a"b"\tc']
    for _ in range(260):
        fields = _to_export_fields(_make_order(rng))
        for position in rng.sample(range(31), rng.choice([0, 0, 1, 31])):
            quoted = '"' + fields[position].replace('"', '""') + '"'
            fields[position] = rng.choice(
                [quoted] * 20 + [quoted + 'x""', quoted[:-1], '"NA"']
            )
        lines.append(
            "\t".join((fields + [""])[: rng.choice([31] * 6 + [8, 9, 28, 32])])
        )
    lines += (
        rng.sample(lines, 30)
        + ["\t".join(_to_export_fields({"destination_route": "AAA-BBB"}))] * 400
    )
    rng.shuffle(lines)
    received_at_by_file = {
        file_name: _random_timestamp(rng)
        for file_name in ("big.tsv", "a/b=%.tsv", "c.tsv", "d.tsv", "")
    }
    rows = []
    for line_id, line in zip(_random_ids(rng, len(lines)), lines):
        file_name = rng.choice(["big.tsv"] * 6 + list(received_at_by_file))
        received_at = received_at_by_file[file_name] - timedelta(
            days=rng.choice([0, 200])
        )
        metadata = {
            "line_id": line_id,
            "file_name": file_name,
            "line_no": rng.randrange(40),
        }
        rows.append(metadata | {"received_at": received_at, "line": line})
    redelivered_rows = [
        row | {"file_name": "again.tsv", "line_id": 2**62 + n}
        for n, row in enumerate(rows[:9])
    ]
    return [
        *rows,
        *redelivered_rows,
        rows[0] | {"file_name": "blank.tsv", "line_id": 2**62 - 1, "line": None},
    ]


def _make_messages(rng: random.Random, feed: list[dict]) -> list[dict]:
    rows = []
    for message_id in _random_ids(rng, 120):
        order = rng.choice(feed) if rng.random() < 0.8 else _make_order(rng)
        fields = _to_export_fields(order)
        fields[6], fields[20] = rng.choice(DATES) or "", fields[0]
        packed = "|".join(fields[1 : rng.choice([26] * 12 + [25, 27, 1])])
        rows.append(
            {
                "message_id": message_id,
                "received_at": _random_timestamp(rng),
                "packed": packed,
            }
        )
    rows[5]["packed"] = None
    return rows + rng.sample(rows, 15)


def _make_user(rng: random.Random) -> dict:
    location = {
        "street": 'a "b",\nc',
        "city": rng.choice(["x", "y", "", None]),
        "zip": "01",
    }
    unix_timestamps = [
        0,
        951782400,
        1267372800,
        1582992000,
        1583020799,
        -1893456001,
        -1893456000,
        10**15,
        None,
    ]
    return {
        "email": rng.choice(EMAILS),
        "gender": rng.choice(["female", "female", "male", "Female", "", None]),
        "name": rng.choice(
            [{"title": "mx", "first": "é", "last": "z"}, {"last": None}, None]
        ),
        "location": rng.choice([location | {"state": rng.choice(STATES)}] * 9 + [None]),
        "phone": rng.choice(["(000)-000-0000", "(1)-2", "12", "٣", "", None]),
        "registered": rng.choice(unix_timestamps),
        "username": rng.choice(
            ["guest"] * 12 + ["", None, "Guest", *map(str, range(25))]
        ),
        "dob": rng.choice(unix_timestamps),
    }


def _records(rng: random.Random) -> list[dict]:
    users = [_make_user(rng) for _ in range(200)]
    # Add a long chain of accounts linked alternately by email and phone, plus isolated accounts.
    for i, suffix in enumerate(rng.sample(range(40), 40)):
        shared_contacts = {
            "email": f"{i // 2}@chain.test",
            "phone": f"77{(i + 1) // 2}",
        }
        users.append(_make_user(rng) | shared_contacts | {"username": f"chain{suffix}"})
    users += [
        _make_user(rng) | {"username": f"alone{n}", "email": "x", "phone": "0"}
        for n in range(3)
    ]
    rng.shuffle(users)
    return [
        user | {"record_id": record_id, "fetched_at": _random_timestamp(rng)}
        for record_id, user in zip(_random_ids(rng, len(users)), users)
    ]


def _make_responses(rng: random.Random) -> list[dict]:
    schema_drift_cases = [
        *(
            {"dob": "1990"},
            {"dob": 1.0},
            {"phone": 12},
            {"location": "here"},
            {"Email": "e"},
        ),
        *(
            {"rating": 4.0},
            {"score": 1},
            {"score": 1.5},
            {"n": 1},
            {"n": ""},
            {"void": None},
        ),
        *(
            {"deep": {"er": {"est": True}}},
            {"hollow": {}},
            {"tags": [{"a": 1}, 2]},
            {"tags": []},
        ),
    ]
    bodies = [
        None,
        "",
        " ",
        "null",
        "[]",
        '{"Results": []}',
        '{"results": {}}',
        '{"results": []}',
    ]
    for _ in range(25):
        results = [
            {"user": _make_user(rng) | rng.choice(schema_drift_cases)}
            for _ in range(rng.randrange(8))
        ]
        results += rng.sample(
            [None, 1, "x", [], {}, {"user": None}, {"user": []}, {"user": {}}], 2
        )
        rng.shuffle(results)
        bodies.append(json.dumps({"results": results}, indent=rng.choice([None, 1])))
    bodies += [
        bodies[-1][:-1],
        bodies[-1] + " x",
        f"\n{bodies[-1]} ",
        *[bodies[-2]] * 12,
    ]
    rng.shuffle(bodies)
    return [
        {
            "payload_id": payload_id,
            "url": "api",
            "fetched_at": _random_timestamp(rng),
            "body": body,
        }
        for payload_id, body in zip(_random_ids(rng, len(bodies)), bodies)
    ]


def _make_page_html(rng: random.Random) -> str:
    headers = rng.sample(list(BANK_HEADERS), rng.choice([7] * 9 + [5]))
    headers += rng.choice([[], ["StateSt"]])
    values_by_header = {
        "StateSt": ["GA", "GA", "NE", "ne", "&nbsp;FL ", "NA", ""],
        "CertCert": ["1", "1", "2", "3", "04", "5", "x", "9" * 19],
    }
    markup = "<tr>" + "".join(
        f"<th><b>{header[:3]}</b>{header[3:]}" for header in headers
    )
    for _ in range(rng.choice([0, 1, 4, 6, 9])):
        markup += "<TR>"
        for header in headers[: rng.choice([8] * 6 + [0, 3])]:
            span = rng.choice([""] * 25 + [" rowspan=2", ' colspan="2"'])
            cell_values = values_by_header.get(
                header, ["7"] * 6 + ["A &amp;<br> B", "N/A"]
            )
            markup += f"<td{span}>{rng.choice(cell_values)}"
    return f"<!-- <table> --><table>{markup}" + rng.choice(
        ["", "</table><table><td>x</table>"]
    )


def _make_pages(rng: random.Random) -> list[dict]:
    pages = [
        None,
        "",
        "<p>down",
        "<table></table>",
        *(_make_page_html(rng) for _ in range(40)),
    ]
    rng.shuffle(pages)
    return [
        {
            "page_id": page_id,
            "url": rng.choice("aaaabc"),
            "fetched_at": _random_timestamp(rng),
            "html": html,
        }
        for page_id, html in zip(_random_ids(rng, len(pages)), pages)
    ]


def _make_closures(rng: random.Random) -> list[dict]:
    entries = [
        {
            "bank_name": rng.choice(BANK_NAMES),
            "city": rng.choice(["Z", "a", "é", "😀", "ｚ", 'tab\t"line\r\n', "", None]),
            "state": rng.choice(["GA", "GA", "GA", "ga", "NE", "ne", "", None]),
            "cert": rng.choice([1] * 30 + [None] * 5 + list(range(70))),
            "acquirer": rng.choice(BANK_NAMES + ["ADA NATIONAL BANK"] * 8),
            "closing_date": rng.choice(DATES),
        }
        for _ in range(200)
    ]
    # Add an acquisition chain: each bank is acquired by the next one to close.
    entries += [
        {
            "bank_name": f"c{n}",
            "acquirer": f"C{n + 1}",
            "cert": 100 + n,
            "closing_date": f"{2000 + n}-1-1",
        }
        for n in range(11)
    ]
    return [
        entry | {"entry_id": entry_id, "listed_at": _random_timestamp(rng)}
        for entry_id, entry in zip(_random_ids(rng, len(entries)), entries)
    ]
