"""Synthetic edge-case data with frequent ties, nulls, refunds and boundary values."""

import codecs
import random
from datetime import date, timedelta
from decimal import Decimal

from pursewatch import uk_rules
from tests.builders import HEADER, NOON, csv_bytes, line, assign_payment_ids, payment

DEPARTMENTS = ["HMRC"] * 4 + ["Home Office", "Home Office", "DfT", "Closed", ""]
SUPPLIERS = [
    *["ALPHA LTD"] * 5,
    "ALPHA LIMITED",
    "ALPHA",
    "ALPHAS",
    "ALPS PLC",
    "ÅLPHA",
    "BETA & CO",
    "BETA AND CO",
    "beta co",
    "LTD",
    "&",
    " ",
    "",
    None,
]
AMOUNTS = [
    "100",
    "100",
    "100",
    "99",
    "101",
    "101.01",
    "100.50",
    "99.50",
    "98.99",
    "-100",
    "-100",
    "0",
    "500",
    "500.01",
    "1000",
    "1000.01",
    "1002.50",
    "-1000",
    "0.01",
    "-0.30",
    "25000",
]
TEXTS = [
    None,
    "",
    " ",
    "Misc",
    "Desks",
    "desks",
    "audit",
    "it-desk",
    "C++ tools",
    "c++11",
    "FAÇADE",
    "facade",
    "legal cloud",
    "illegal",
    'a "quoted", \\ text\nover lines',
    "東棟 🚧 legal",
    " #first\r\nsecond\rthird ",
    "0123456789",
    '""',
    "NULL",
]
KEYWORDS = [
    ("IT", "IT", 1),
    ("it", "IT", 1),
    ("it", "IT", 1),
    ("C++", "IT", 1),
    ("cloud", "IT", 1),
    ("", "IT", 1),
    ("façade", "Construction", 3),
    ("legal", "Legal", 5),
    ("legal", "Grants", 5),
    ("cloud", "Legal", 5),
    ("desk", "Administrative", 8),
    (".*", "Operations", 4),
]
LOOKUP = [
    ("HMRC", "Desks", "Administrative"),
    ("HMRC", "audit", "Legal"),
    ("DfT", "", "Grants"),
    ("Home Office", "Misc", "Operations"),
    ("DfT", "Unused", "IT"),
]
CATEGORIES = ["IT", "IT", "IT", "IT", "Legal", "Grants", None]
DATE_CELLS = ["01/01/2024"] * 6 + [
    "2/1/2024",
    "29/02/2024",
    "31/02/2024",
    "2024-01-01",
    "",
]
AMOUNT_CELLS = ["100"] * 4 + [
    "£1,000.01",
    "-£100",
    " 1e2 ",
    "1.005",
    "-.5",
    "(100)",
    "NaN",
    "",
]


def tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        "payments": assign_payment_ids(_generate_payments(rng)),
        "spend_files": _files(rng),
        "category_keywords": KEYWORDS,
        "expense_type_rules": LOOKUP,
        "payment_thresholds": [
            ("HMRC", Decimal(1000), date(2026, 1, 31)),
            ("Home Office", Decimal("100.50"), date(2020, 1, 1)),
            ("DfT", Decimal(0), date(2030, 1, 1)),
            ("Idle", Decimal(5), date(2020, 1, 1)),
        ],
        "category_reviews": 2
        * [
            (
                review_id,
                rng.randint(1, 700),
                rng.choice(CATEGORIES),
                _random_timestamp(rng),
            )
            for review_id in range(600)
        ],
        "rule_edits": [
            (
                edit_id,
                rng.choice(DEPARTMENTS),
                rng.choice(TEXTS[1:8]),
                category,
                _random_timestamp(rng),
            )
            for edit_id, category in enumerate(rng.choices(CATEGORIES, k=25))
        ],
    }


def _random_timestamp(rng: random.Random):
    return NOON + timedelta(hours=12 * rng.randrange(3))


def _generate_payments(rng: random.Random) -> list[dict]:
    payments = [
        payment(
            rng.choice(AMOUNTS),
            rng.randrange(rng.choice([3, 40, 900])),
            department=rng.choice(DEPARTMENTS),
            supplier=rng.choice(SUPPLIERS),
            expense_type=rng.choice(TEXTS[: rng.choice([2, 8, len(TEXTS)])]),
            description=rng.choice(TEXTS),
            expense_area=rng.choice(["North", "", None]),
            transaction_number=rng.choice(
                [None, "", "7", "007", str(rng.randrange(200))]
            ),
            postcode=rng.choice(
                [None, "", " ", "", "", "ZZ1 1ZZ", "zz11zz", "ZZ2 2ZZ"]
            ),
            source_file=f"{rng.randrange(8)}.csv",
            month="1999-01",
            loaded_at=_random_timestamp(rng),
        )
        for _ in range(600)
    ]
    net_zero_payments = [
        payment(amount, department="Even", supplier=str(amount)) for amount in (5, -5)
    ]
    refunds = [
        payment(-amount, department="Owed", supplier=str(amount))
        for amount in (15, 16, 69)
    ]
    return payments + rng.sample(payments, 40) + net_zero_payments + refunds


def _files(rng: random.Random) -> list[tuple]:
    def generate_csv() -> bytes:
        records = [
            line(
                rng.choice(AMOUNT_CELLS),
                rng.choice(DATE_CELLS),
                rng.choice(["Alpha Ltd", "\xa0beta co\t", "Straße", ""]),
                rng.choice(["7", "007", ""]),
                rng.choice(["# cloud", 'a, "b"\r\nc', "Café –", ""]),
            )[: rng.choice([10, 10, 10, 8, 3])]
            for _ in range(rng.choice([0, 4, 12]))
        ]
        encoding = rng.choice(["utf-8", "utf-8", "utf-8-sig", "cp1252"])
        content = csv_bytes(
            *records, encoding=encoding, ending=rng.choice(["\n", "\r\n"])
        )
        return rng.choice([content, content.rstrip(), content + b"\n,,,\n\r\n"])

    files = {f"{i}/HMRC/{rng.randrange(12)}.csv": generate_csv() for i in range(16)}
    reversed_header = [*reversed(HEADER), "Amount", "", ""]
    files |= {f"copy/{path}": data for path, data in list(files.items())[:4]}
    files |= {
        "DfT/0.csv": csv_bytes(
            line("£5"), header=uk_rules.HEADERS["DfT"], encoding="cp1252"
        ),
        "DfT/1.csv": csv_bytes(header=uk_rules.HEADERS["DfT"]),
        "Home Office/a+b %20.csv": csv_bytes(
            line()[:8], header=uk_rules.HEADERS["Home Office"]
        ),
        "HMRC/reversed.csv": csv_bytes(
            [*reversed(line()), "9"], header=reversed_header
        ),
        "HMRC/wide.csv": csv_bytes(line(), [*line(), "one more"]),
        "HMRC/titled.csv": b"Payments\n" + csv_bytes(line()),
        "HMRC/lacking.csv": csv_bytes(line()[:4], header=HEADER[:4]),
        "HMRC/empty.csv": b"",
        "HMRC/blank.csv": codecs.BOM_UTF8 + b"\r\n\n",
        "HMRC/2025/deep.csv": csv_bytes(line()),
        "HMRC/loud.CSV": csv_bytes(line()),
        "hmrc/0.csv": csv_bytes(line("£5"), encoding="cp1252"),
        "alone.csv": csv_bytes(line()),
    }
    return [(path, _random_timestamp(rng), data) for path, data in files.items()]
