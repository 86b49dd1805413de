"""Small edge-case tables, far dirtier than real data. All names, keys and malformed lines are synthetic.

Values are sampled from short lists, so ties, duplicates and nulls occur in every combination. Keys are skewed:
the first value of each key list is a hot key that accounts for about a third of the rows.
"""

import random
from datetime import date, datetime, timedelta

from smelthouse.sources.schemas import (
    CATEGORIES,
    CUSTOMER_FEED,
    CUSTOMERS,
    EXPORT_LINES,
    LOCATIONS,
    PERSONS,
    PRODUCT_FEED,
    PRODUCTS,
    SALES,
    SALES_FEED,
    SOURCES,
)

CUSTOMER_IDS = [0, None, -7, 2**62, *range(1, 60)]
LATE_CUSTOMER_IDS = [70, -9, *range(71, 85)]
CUSTOMER_NUMBERS = [
    "K1",
    None,
    "",
    " ",
    "k2",
    "K2 ",
    "É3",
    "é3",
    "NAS1",
    *(f"K{number}" for number in range(2, 90)),
]
FIRST_NAMES = [
    None,
    "",
    " ",
    "Ada",
    " Ada ",
    "ADA",
    "Adda",
    "Ada\t",
    "Ad\U0001d538",
    "Adａ",
    " Éda",
]
LAST_NAMES = [None, "", "Quill", "Quill", "quill ", "Quil", "Qiull", "カミ"]
CODES = [
    None,
    "",
    " ",
    "M",
    "m ",
    " S",
    "s",
    "F",
    "f",
    "F\r",
    "R",
    " t",
    "x",
    "n/a",
    "Female",
    "MALE ",
]
COUNTRIES = [
    "US",
    None,
    "",
    "  ",
    "DE",
    "de",
    " USA ",
    "usa",
    "US\r",
    "France",
    "germany",
    "United state",
]
DATES = [
    None,
    date(2019, 1, 1),
    date(2021, 1, 31),
    date(2021, 2, 1),
    date(2024, 2, 29),
    date(2025, 12, 31),
]
BIRTH_DATES = [
    date(1900, 1, 1),
    None,
    date(2004, 2, 29),
    date(2023, 5, 5),
    date(2026, 1, 1),
    date(2026, 1, 2),
]

PRODUCT_NUMBERS = [
    "P1",
    None,
    "",
    " ",
    "p1",
    "P1 ",
    *(f"P{number}" for number in range(2, 16)),
]
PRODUCT_KEYS = [
    None,
    "",
    "AA",
    "AA-AA-",
    "aa-aa-p1",
    "BB-BB-P1",
    "AA_AA-P2",
    "CC-CC-P2",
    "ZZ-ZZ-P3",
] + [f"{'AA-AA' if number % 3 else 'BB-BB'}-P{number}" for number in range(1, 13)]
ORDER_NUMBERS = ["O1", None, "", " ", "o1", *(f"O{number}" for number in range(2, 70))]
INTEGER_DATES = [
    *(
        None,
        0,
        -2021011,
        -20210101,
        2021011,
        202101011,
        20210229,
        20211301,
        20210100,
        10000101,
        99991231,
    ),
    *(
        20201230,
        20210101,
        20210131,
        20210201,
        20210203,
        20220201,
        20230301,
        20240228,
        20240229,
        20240301,
    ),
    *(
        20240630,
        20240701,
        20241231,
        20250228,
        20250301,
        20250630,
        20250701,
        20251231,
        20260101,
    ),
]
AMOUNTS = [None, 0, -10, 1, 9, 10, 10, 20, 2**31 - 1, -(2**31)]
QUANTITIES = [None, 0, -2, 1, 1, 2, 2, 3, 32, 60_000]
PRICES = [None, 0, -5, 1, 5, 5, 5, 10, 10, 15, 16, -(2**31)]

MALFORMED_FIELDS = [
    *(
        "",
        " ",
        "\\N",
        " \\N",
        '"a,b"',
        " 7 ",
        "+7",
        "-0",
        "007",
        "7.5",
        "1e3",
        "12x",
        "\t7",
        "7\r",
        "٣",
        "2147483648",
    ),
    *(
        "9223372036854775808",
        " 2021-03-04 ",
        "2021-3-4",
        "2021-02-29",
        "0000-01-01",
        "0001-01-01",
        "2021-03-04T",
    ),
    *(
        "2021-03-04 05:06:07",
        "2021-03-04 24:00:00",
        "2021-03-04 23:59:60",
        "2021-03-04 05:06",
    ),
]
MALFORMED_LINES = ["", "  ", "\r", " \r\r", "\t", ",", ",,,,,,,,,,,", "\\N", "x\ry"]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every extract, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_choice(values):
        return values[0] if rng.random() < 1 / 3 else choice(values)

    def make_customer(ids=CUSTOMER_IDS):
        return (
            skewed_choice(ids),
            skewed_choice(CUSTOMER_NUMBERS),
            choice(FIRST_NAMES),
            choice(LAST_NAMES),
            choice(CODES),
            choice(CODES),
            choice(DATES),
        )

    def make_product():
        day = choice(DATES)
        start_time = day and datetime(day.year, day.month, day.day, choice([0, 0, 23]))
        product_id = choice([None, None, *range(60)])
        return (
            product_id,
            skewed_choice(PRODUCT_KEYS),
            choice(FIRST_NAMES),
            choice([None, 0, -3, 7]),
            choice(CODES),
            start_time,
        )

    def make_order_line(order_number):
        customer_id = (
            skewed_choice(CUSTOMER_IDS)
            if rng.random() < 0.7
            else skewed_choice(LATE_CUSTOMER_IDS)
        )
        dates = (choice(INTEGER_DATES) for _ in range(3))
        return (
            order_number,
            skewed_choice(PRODUCT_NUMBERS),
            customer_id,
            *dates,
            choice(AMOUNTS),
            choice(QUANTITIES),
            choice(PRICES),
        )

    def make_erp_id(*prefixes):
        customer_number = skewed_choice(CUSTOMER_NUMBERS)
        return None if customer_number is None else choice(prefixes) + customer_number

    def make_category():
        return (
            choice(["AA_AA", "BB_BB", "CC_CC", "", None]),
            choice([None, "", "n/a", "Tents"]),
            choice([None, "x"]),
            "No",
        )

    def make_received_at():
        return datetime(2026, 1, 1) + timedelta(
            hours=6 * rng.randrange(60), seconds=choice([0, 0, 1])
        )

    def add_duplicates(rows):
        return rng.sample(
            rows + rng.choices(rows[:5], k=len(rows) // 8), len(rows) + len(rows) // 8
        )

    row_factories = {
        CUSTOMERS: (make_customer, 200),
        PRODUCTS: (make_product, 70),
        SALES: (lambda: make_order_line(skewed_choice(ORDER_NUMBERS)), 900),
        PERSONS: (
            lambda: (
                make_erp_id("", "NAS", "NAS", "nas", "NASNAS"),
                skewed_choice(BIRTH_DATES),
                choice(CODES),
            ),
            250,
        ),
        LOCATIONS: (
            lambda: (make_erp_id("", "-", "--"), skewed_choice(COUNTRIES)),
            250,
        ),
        CATEGORIES: (make_category, 7),
    }
    tables = {
        name: add_duplicates([make_row() for _ in range(count)])
        for name, (make_row, count) in row_factories.items()
    }

    order_events = [
        (skewed_choice([*ORDER_NUMBERS[:30], "N1", "N2", "N3"]), make_received_at())
        for _ in range(60)
    ]
    feed_ids = [*LATE_CUSTOMER_IDS, *CUSTOMER_IDS[:30]]
    tables[CUSTOMER_FEED] = add_duplicates(
        [(*make_customer(feed_ids), make_received_at()) for _ in range(90)]
    )
    tables[PRODUCT_FEED] = add_duplicates(
        [(*make_product(), make_received_at()) for _ in range(30)]
    )
    tables[SALES_FEED] = add_duplicates(
        [
            (*make_order_line(order_number), received_at)
            for order_number, received_at in order_events
            for _ in range(choice([1, 4]))
        ]
    )

    def make_csv_line(source):
        if rng.random() < 0.1:
            return choice([*MALFORMED_LINES, ",".join(SOURCES[source])])
        fields = (
            "" if value is None else str(value) for value in row_factories[source][0]()
        )
        return ",".join(
            choice(MALFORMED_FIELDS) if rng.random() < 0.12 else field
            for field in fields
        )

    tables[EXPORT_LINES] = [
        ("unknown_source", "a.csv", 1, "header"),
        ("unknown_source", "a.csv", 2, "1,2"),
    ]
    for source, (_, count) in row_factories.items():
        header = ",".join(SOURCES[source])
        files = {
            "a.csv": [header, *(make_csv_line(source) for _ in range(count // 2))],
            "b +1%.csv": [
                "﻿" + header + "\r",
                *(make_csv_line(source) + "\r" for _ in range(count // 4)),
            ],
            "blank-header.csv": [
                "",
                *(make_csv_line(source) for _ in range(count // 4)),
                "",
            ],
            "only-header.csv": [header],
        }
        for name, lines in files.items():
            tables[EXPORT_LINES] += [
                (source, name, line_number, text)
                for line_number, text in enumerate(lines, 1)
            ]
    rng.shuffle(tables[EXPORT_LINES])
    return tables
