"""Generate a small source dataset that covers the feeds' edge cases.

All data is synthetic, including the malformed values and CSV lines. It has duplicate and null
keys, skew toward one order, customer and product, and amounts on half-cent rounding boundaries.
"""

import random
from datetime import date, datetime, timedelta

from tallyhouse.schemas import ORDER_COLUMNS
from tests.support import ORDERS_HEADER, make_manager, make_return_notice

_REGIONS = [
    "East",
    "East",
    "East",
    "West",
    "South",
    "east",
    " East",
    "",
    "Ünter",
    "😀",
    "ﬀ",
]
_BAD_DATES = [
    "2/30/2023",
    "2024-10-03",
    "1/2/23",
    "N/A",
    "",
    " 01/02/2023 ",
    "1/2/2023\n",
]
_BAD_NUMBERS = ["NaN", "1e3", "12,50", "$4", "(3)", "", "  ", "12d", "٣"]
_BAD_NUMBERS += [" 7.5 ", "+.5", "5.", "-0"]
_PERSON_NAMES = [
    "Ann Bo",
    " ann  BO",
    "Émile Ko",
    "éMILE KO",
    "Cy",
    "Di",
    "Ed",
    "Flo",
    "Gus",
    " ",
    "",
]
_PRODUCT_NAMES = [
    "Desk Lamp",
    'Label, 8 1/2" x 11"',
    "Back\\slash",
    '"Plus" Pen',
    "青 Chair",
    "42",
]
_RETURNED_VALUES = ["Yes", "yes", "YES", "No", "no", " yes", "maybe", ""]
# Ingestion times that fall exactly on the cutoffs used by the jobs.
_CUTOFF_TIMES = [
    datetime(*year_month, 1)
    for year_month in ((2023, 1), (2024, 1), (2024, 10), (2025, 1))
]


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    lines = [_generate_order_line(rng) for _ in range(700)]
    lines += rng.choices(lines, k=40)
    lines += [
        line | {"ingested_at": _generate_ingestion_time(rng)}
        for line in rng.choices(lines, k=40)
    ]
    notices = [
        make_return_notice(
            _maybe_null(rng, _generate_skewed_key(rng, "O", 260)),
            _nullable_choice(rng, _RETURNED_VALUES),
            _generate_ingestion_time(rng),
        )
        for _ in range(250)
    ]
    changes = [
        _generate_order_line(rng)
        | {"change_id": change_id, "changed_at": rng.choice(_CUTOFF_TIMES)}
        | {"is_delete": rng.random() < 0.3}
        for change_id in range(300)
    ]
    people = [
        ("Zoe", "East"),
        ("Abe", "East"),
        ("Abe", "East"),
        ("Abe", "Ünter"),
        ("Mo", "West"),
    ]
    people += [(None, "South"), ("Nobody", None), ("Idle", "North"), ("Blank", "")]
    editions = [
        {
            "edition_date": date(
                rng.choice([2022, 2023, 2024]), rng.choice([1, 4, 7, 10]), 1
            ),
            "person": _nullable_choice(rng, ["Abe", "Mo", None]),
            "region": _nullable_choice(rng, _REGIONS),
        }
        for _ in range(70)
    ]
    return {
        "raw_orders": lines,
        "raw_returns": notices + notices[:20],
        "raw_people": [make_manager(*person) for person in people],
        "people_editions": editions,
        "order_changes": changes + changes[:30],
        "orders_csv": _generate_archive_rows(rng, _generate_order_files(rng)),
        "returns_csv": _generate_archive_rows(rng, _generate_return_files(rng)),
        "people_csv": _generate_archive_rows(
            rng,
            {
                "a.csv": [
                    "Person,Region",
                    "Zoe,East",
                    '"Abe, Jr",East',
                    ",West",
                    "Solo",
                    "Mo,",
                ]
            },
        ),
    }


def _maybe_null(rng, value):
    return None if rng.random() < 0.04 else value


def _nullable_choice(rng, options):
    return _maybe_null(rng, rng.choice(options))


def _generate_skewed_key(rng, prefix, cardinality):
    return f"{prefix}-{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"


def _generate_ingestion_time(rng):
    if rng.random() < 0.15:
        return rng.choice(_CUTOFF_TIMES)
    return datetime(2022, 10, 1) + timedelta(
        days=rng.randrange(900), hours=rng.choice([0, 23])
    )


def _generate_order_line(rng):
    def maybe_corrupt_date(timestamp):
        formatted = f"{timestamp.month}/{timestamp.day}/{timestamp.year}"
        return _nullable_choice(rng, _BAD_DATES) if rng.random() < 0.06 else formatted

    def maybe_corrupt_number(text):
        return _nullable_choice(rng, _BAD_NUMBERS) if rng.random() < 0.03 else text

    ingested_at = _generate_ingestion_time(rng)
    ordered_at = ingested_at - timedelta(
        days=rng.choice([-1, 2, 14, 15, 30, 31, 200, 700])
    )
    return {
        "row_id": 2**40 if rng.random() < 0.1 else rng.randrange(600),
        "order_id": _maybe_null(
            rng, _generate_skewed_key(rng, "O", 250) if rng.random() < 0.99 else " "
        ),
        "order_date": maybe_corrupt_date(ordered_at),
        "ship_date": maybe_corrupt_date(
            ordered_at + timedelta(days=rng.randrange(-1, 12))
        ),
        "ship_mode": _nullable_choice(
            rng, ["Ground", "Ground", "GROUND", "Next  Day", "next day"]
        ),
        "customer_id": _maybe_null(rng, _generate_skewed_key(rng, "C", 150)),
        "customer_name": _nullable_choice(rng, _PERSON_NAMES),
        "segment": _nullable_choice(rng, ["Household", "Business", "business"]),
        "country": _nullable_choice(rng, ["Testland", "Otherland"]),
        "city": _nullable_choice(rng, ["Aton", "Beton", ""]),
        "state": _nullable_choice(rng, ["Upper", "Lower"]),
        "postal_code": _nullable_choice(rng, [f"{rng.randrange(200):05d}"] * 9 + [" "]),
        "region": _nullable_choice(rng, _REGIONS),
        "product_id": _maybe_null(
            rng, _generate_skewed_key(rng, "P", rng.choice([5, 40]))
        ),
        "category": _nullable_choice(rng, ["Furniture", "Office"]),
        "sub_category": _nullable_choice(rng, ["Chairs", "Paper", "paper "]),
        "product_name": _nullable_choice(rng, _PRODUCT_NAMES),
        "sales": maybe_corrupt_number(f"{rng.randrange(-20, 400) * 1.005:.3f}"),
        "quantity": maybe_corrupt_number(
            rng.choice(["0", "1", "2", "+3", "007", "9", "-1", "4", "5", "6"])
        ),
        "discount": maybe_corrupt_number(
            rng.choice(["0", "0.2", "0.205", "0.4", "1", "20", "-0.1", "0.1"])
        ),
        "profit": maybe_corrupt_number(f"{rng.randrange(-8, 8) * 0.125:.3f}"),
        "ingested_at": ingested_at,
    }


def _generate_csv_record(rng, fields):
    def format_field(value):
        text = "" if value is None else str(value).replace("\n", "")
        must_quote = "," in text or text.startswith('"')
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.1
            else text
        )

    text = ",".join(map(format_field, fields))
    malformed_records = [
        text + ",x",
        text.rsplit(",", 1)[0],
        '"' + text,
        '"a"b' + text,
        "",
        "   ",
    ]
    return rng.choice(malformed_records) if rng.random() < 0.15 else text


def _generate_order_files(rng):
    def generate_file(header, columns=ORDER_COLUMNS):
        records = [
            _generate_csv_record(rng, map(_generate_order_line(rng).get, columns))
            for _ in range(25)
        ]
        return [header, *records, records[0], header]

    header_names = ORDERS_HEADER.split(",")
    return {
        "plain.csv": generate_file(ORDERS_HEADER),
        "marked.csv": generate_file("\N{BYTE ORDER MARK}" + ORDERS_HEADER.upper()),
        "sub/dir 100%+ü=.csv": generate_file(
            ",".join(f'"{n}"' for n in header_names[::-1]), ORDER_COLUMNS[::-1]
        ),
        "_extra.csv": generate_file(
            f"Note.1,{ORDERS_HEADER},,", ("x", *ORDER_COLUMNS, "x", "x")
        ),
        "007": generate_file(f"{ORDERS_HEADER},Order-ID", (*ORDER_COLUMNS, "order_id")),
        "short.csv": generate_file(",".join(header_names[:-1]), ORDER_COLUMNS[:-1]),
        "badly_quoted.csv": generate_file('"' + ORDERS_HEADER),
        "empty_header.csv": generate_file(""),
        "no_header.csv": [None, *generate_file(ORDERS_HEADER)],
        "header_only.csv": [ORDERS_HEADER],
        "": generate_file(ORDERS_HEADER),
    }


def _generate_return_files(rng):
    records = [
        _generate_csv_record(
            rng,
            [
                _generate_skewed_key(rng, "O", 250),
                _nullable_choice(rng, _RETURNED_VALUES),
            ],
        )
        for _ in range(150)
    ]
    return {"plain.csv": ["Order ID,Returned", *records]}


def _generate_archive_rows(rng, files):
    def generate_landing_time(day):
        return datetime(2024, (1, 6, 11)[(day - 1) % 3], day, rng.randrange(24))

    rows = [
        {
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
            "landed_at": generate_landing_time(day),
        }
        for day, (name, lines) in enumerate(files.items(), start=1)
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]
    rng.shuffle(rows)
    return rows
