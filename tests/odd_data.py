"""Generate a small, seeded dataset with ties, duplicates and malformed records.

All data is synthetic, and the malformed lines and records are intentional. Values are sampled from very
short lists, so key collisions and combinations of edge cases occur far more often than in real data.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from fareloom.schemas import CATEGORIES, REPORT_HEADER, VISIT_SCHEMA
from fareloom.sources.datasets import TABLE_SCHEMAS
from tests.samples import (
    EXPORT_HEADER,
    make_arrow_table,
    format_export_line,
    make_report_row,
    format_report,
)

CAMPAIGNS = {
    "Café sale": "spring",
    "café  SALE": "Spring",
    "Осень": "сheck",
    "A;B": "spring",
    "Blank": "",
    "NA": "na",
}
TAGS = [
    None,
    "",
    "spring",
    "spring",
    "сheck",
    "check",
    " SPRING ",
    "sprung",
    "spr",
    "n",
    "🎈na",
]
NAMES = [
    *CAMPAIGNS,
    "Receipt",
    "Cafe\u0301\tsale ",
    "Осе\nнь",
    "Осе\rнь",
    'say "hi"',
    "",
    None,
]
TEXTS = [
    "",
    " ",
    "plain",
    "O'Neil",
    "a, b",
    "c\\d",
    "\\n",
    "[x]",
    "','",
    '"q"',
    "Ünï ☃ 🎈",
    "x\u2028y",
    "#",
    "\\",
]
ROUTES = [
    "AAA-BBB",
    "BBB-AAA",
    "AAA-BBB",
    "BBB-AAA",
    "AAA-AAA",
    "AAA",
    "-AAA",
    "AAA-BBB-CCC",
    "CCC-AAA",
    "",
]
COUNTS = [
    "0",
    "1",
    "7",
    "20",
    "100",
    "100",
    "2.5",
    "3.5",
    "-1.5",
    "-0",
    "0.99",
    "",
    None,
    "n/a",
    "1 204",
    "3,5",
    "9\n",
]
INVALID_FIELD_OVERRIDES = [
    {"client_id": "9223372036854775808"},
    {"visit_id": "-1"},
    {"visit_id": "1.0"},
    {"visit_date": "2024-02-30"},
    {"visit_date": "2024-10-7"},
    {"goals_id": "[1, 2]"},
    {"goals_id": "[1.5]"},
    {"goals_id": "[99999999999999999999]"},
    {"products_price": "[1e3]"},
    {"products_price": "[1,]"},
    {"products_id": "['a'b']"},
    {"products_id": r"['a\']"},
    {"purchase_id": "[a]"},
    {"purchase_date_time": r"[\'2024-10-07 24:00:00\']"},
    {"purchase_date_time": r"[\'2024-02-30 10:00:00\']"},
    {"utm_source": "one\ttoo many"},
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    history = [
        _visit(rng, visit_num, _random_history_date(rng))
        for visit_num in rng.sample(range(1000), 400)
    ]
    # Tabs, line breaks and fractional seconds are valid in a table, but not in an export line.
    history[0] |= {
        "utm_source": " a\tb\r\nc ",
        "products_name": ["x\ty\r\n"],
        "purchase_id": [""],
    }
    history[1] |= {
        "purchase_id": ["1&A&X"],
        "purchase_date_time": [datetime(2024, 3, 10, 2, 30)],
    }
    tables = {
        "visits": history + rng.choices(history, k=60),
        "visit_export": _generate_export_lines(rng, history),
        "report_files": list(enumerate(_generate_report_files(rng))),
        "mailing_report": [_generate_report_row(rng) for _ in range(500)],
        "campaign_map": list(CAMPAIGNS.items()),
        "transactional_mailings": [("Receipt",), ("Осень",)],
        "product_categories": [(name,) for name in CATEGORIES],
    }
    for name, rows in (
        tables | _generate_client_tables(random.Random(seed), history)
    ).items():
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rng.sample(rows, len(rows))),
            output_dir / f"{name}.parquet",
        )


def _generate_client_tables(rng: random.Random, history: list[dict]) -> dict[str, list]:
    flags = [False, False, False, True, None]
    recipients = [
        (
            rng.choice(history)["client_id"],
            rng.choice(["m1", "m2", "m3", "", None]),
            _random_history_date(rng),
            flag,
        )
        for flag in flags * 120
    ]
    start_times = [time(2), time(12)]
    visit_starts = [
        (row["visit_id"], datetime.combine(row["visit_date"], rng.choice(start_times)))
        for row in history[20:]
    ]
    return {
        "mailing_recipients": recipients + recipients[:50],
        "unfiltered_visits": history + history[:30],
        "visit_starts": visit_starts,
        "client_reviews": [
            (client_id, date(2024, 10, 5), rng.choice(flags))
            for client_id in range(0, 80, 2)
        ],
    }


def _random_history_date(rng: random.Random) -> date:
    return date(2024, 10, 4) - timedelta(
        days=rng.choice([rng.randrange(10), rng.randrange(250)])
    )


def _visit(rng: random.Random, visit_num: int, day: date) -> dict:
    def generate_purchase_id() -> str:
        parts = [
            str(rng.randrange(25)),
            rng.choice(["A", "B", "C", f"P{visit_num}", ""]),
            rng.choice("XY"),
            "more",
        ]
        return "&".join(parts[: rng.choice([0, 1, 2, 3, 3, 3, 3, 3, 3, 3, 4])])

    def sample_array(options: list, approx_length: int) -> list:
        return rng.choices(
            options, k=max(0, approx_length + rng.choice([0] * 10 + [-1, 1]))
        )

    purchases = [
        generate_purchase_id() for _ in range(rng.choice([0, 0, 0, 1, 1, 1, 2, 3]))
    ]
    purchases += purchases[: rng.choice([0, 0, 0, 1])]
    product_purchase_ids = rng.choices(
        purchases * 6 + [generate_purchase_id()],
        k=rng.choice([0, 1, 1, 2, 5]) if purchases else visit_num % 2,
    )
    purchase_times = [
        datetime.combine(day, time(23)) + timedelta(seconds=s)
        for s in (0, 1800, 3600, 5401, 7201, 90000)
    ]
    goals = [101, 102, 103, 104, 105][: rng.randrange(6)] + rng.choices(
        [101, 103, 104, 201], k=rng.randrange(3)
    )
    return {
        "client_id": rng.choice([1, 1, 2, rng.randrange(60), rng.randrange(60)]),
        "counter_user_id_hash": rng.choice(
            [None, "", "0", "A", f"h{visit_num // 3}", *[f"u{visit_num}"] * 20]
        ),
        "visit_id": 2**60 + visit_num,
        "visit_date": day,
        "traffic_source": rng.choice(
            [None, "", "ad", "ad", "email", "Email", "(none)", "(all)"]
        ),
        "adv_engine": rng.choice([None, "", "NA"]),
        "utm_medium": rng.choice(TEXTS),
        "utm_source": rng.choice([None, "email", "почта", "\U0001f388", "\uffee"]),
        "utm_campaign": rng.choice(TAGS),
        "goals_id": rng.sample(goals, len(goals)) if visit_num % 4 == 0 else goals,
        "goals_serial_number": sample_array([1, 2], len(goals)),
        "products_brand": sample_array(TEXTS, len(product_purchase_ids)),
        "products_category1": sample_array(
            ["ticket"] * 6 + ["seat", "meal", "luggage", "Ticket", ""],
            len(product_purchase_ids),
        ),
        "products_category2": sample_array(["inland", ""], len(product_purchase_ids)),
        "products_id": sample_array(ROUTES, len(product_purchase_ids)),
        "products_name": sample_array(TEXTS, len(product_purchase_ids)),
        "products_price": sample_array(
            [100.0, 100.0, 50.0, 20.5, 0.0, -50.0, 12500000.25],
            len(product_purchase_ids),
        ),
        "products_purchase_id": product_purchase_ids,
        "products_quantity": sample_array([1, 1, 2, 0, -1], len(product_purchase_ids)),
        "products_variant": sample_array(
            ["economy", "promo", "", "Эконом"], len(product_purchase_ids)
        ),
        "purchase_id": purchases,
        "purchase_affiliation": sample_array(TEXTS, len(purchases)),
        "purchase_product_quantity": sample_array([0, 1, 2], len(purchases)),
        "purchase_revenue": sample_array(
            [100.0, 100.004, 100.006, 0.125, -0.125, 0.0005, 0.0, 200.0], len(purchases)
        ),
        "purchase_date_time": sample_array(purchase_times, len(purchases)),
    }


def _generate_export_lines(rng: random.Random, history: list[dict]) -> list[tuple]:
    lines = []
    for line_id in range(400):
        export_date = date(2024, 10, 12) + timedelta(weeks=rng.randrange(6))
        visit_num = rng.choice(
            [rng.choice(history)["visit_id"] - 2**60, 1000 + rng.randrange(100)]
        )
        row = _visit(
            rng, visit_num, export_date - timedelta(days=rng.randrange(-1, 16))
        )
        file_id = rng.randrange(3)
        text = format_export_line(
            row,
            **(
                rng.choice(INVALID_FIELD_OVERRIDES)
                if file_id == 0 and line_id % 2
                else {}
            ),
        )
        noisy_lines = [
            f" \t{text}\t\r",
            text.replace("]", "\\s*]"),
            text.replace(",", "\r,"),
            text.replace("'pl", "'\\pl"),
        ]
        non_data_lines = [
            "",
            " \r",
            EXPORT_HEADER,
            "ym:s:clientID",
            "\t".join(VISIT_SCHEMA.names[:24]) if file_id == 0 else "",
        ]
        lines.append(
            (
                line_id,
                export_date,
                file_id,
                rng.choice([text] * 30 + noisy_lines * 3 + non_data_lines),
            )
        )
    return [*lines, (400, date(2024, 11, 16), 9, EXPORT_HEADER)]


def _generate_report_row(rng: random.Random) -> dict:
    day = rng.choice(
        [
            _random_history_date(rng),
            date(2024, 9, 1) + timedelta(days=rng.randrange(35)),
        ]
    )
    edge_case_dates = [
        "31.02.2024",
        "2024-03-05",
        "1.1.24",
        "",
        None,
        "31.5.2023",
        "1.6.2023",
        "16.11.2024",
        "5.10.2024\r",
    ]
    start_dates = [
        "10.3.2024 2:30",
        "01.09.2024 09:05",
        "28.9.2024 0:0",
        "",
        None,
        "1.9.2024 24:00",
        "1.9.2024",
    ]
    counters = ("sent", "delivered", "opened", "clicked", "unsubscribed")
    return make_report_row(
        report_date=rng.choice(
            [f"{day:%d.%m.%Y}"] * 4
            + [f"{day.day}.{day.month}.{day.year}", rng.choice(edge_case_dates)]
        ),
        report_message_name=rng.choice(NAMES),
        report_start_date=rng.choice(start_dates[:3] * 3 + start_dates),
        channel=rng.choice(["Email", "Email", "Push", "", None]),
        campaign=rng.choice([*TEXTS, "two\r\nlines"]),
        category=rng.choice(["Bulk", " Bulk", None]),
        mailing_id=rng.choice(
            ["m1", "m1", "m1", "m2", "m\n2", f"m{rng.randrange(40)}", "", None]
        ),
        report_tags=rng.choice(["", 'a;"b"\r\n\r\nc']),
        report_mailing_variant_num=rng.choice(["1", "1", "2", "01", "", None]),
        **{name: rng.choice(COUNTS[:6] * 8 + COUNTS) for name in counters},
    )


def _generate_report_files(rng: random.Random) -> list[str]:
    def generate_rows() -> list:
        return [_generate_report_row(rng) for _ in range(60)] + [
            "",
            "too;short",
            ";" * 37,
            " ",
        ]

    return [
        "",
        "\ufeff\r\n",
        format_report([]),
        "\ufeff" + format_report(generate_rows()) + "\r\n",
        format_report(generate_rows(), "\r"),
        "\n\n"
        + format_report(generate_rows(), "\n")
        + format_report(generate_rows(), "\r", header=[]),
        format_report(generate_rows(), header=[f'"{name}"' for name in REPORT_HEADER]),
        format_report(generate_rows(), header=REPORT_HEADER[:-1]),
        format_report(generate_rows(), header=[*REPORT_HEADER, "More"]),
        format_report(generate_rows(), header=REPORT_HEADER[::-1]),
    ]
