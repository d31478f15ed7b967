"""Generate synthetic test tables with deliberate data quality issues.

Values have low cardinality to force frequent duplicate ids, ordering ties and key collisions.
"""

import csv
import math
import random
from datetime import datetime, timedelta

from tests.tables import render_export, make_line, make_order, snapshot
from tillstar.sources.feeds import CATALOG, LINES, ORDERS

BAD_TIMES = [
    None,
    "",
    "2026",
    "2026-3-1",
    " 2026-03-01",
    "2026-03-01\n",
    "2026-02-30",
    "0000-01-01",
    "2026-03-01 24:00:00",
    "2026-03-01 12:00",
    "2026-03-01T12:00:00Z",
    "2026-03-01 12:00:00.1234567",
]
# The second timestamp falls in New York's DST gap, the fourth in its DST overlap.
TIMES = [
    "2026-03-01",
    "2026-03-08 02:30:00",
    "2026-06-30T23:59:59.999999",
    "2026-11-01 01:30:00.5",
    "2026-11-01 09:00:00",
    "2026-12-15",
]
LOAD_TIMES = [
    datetime(2026, 3, 5, 2, 30),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 11, 2, 30) + timedelta(microseconds=1),
    datetime(2026, 7, 1),
    datetime(2026, 11, 2, 6),
    datetime(2026, 12, 1),
    datetime(2026, 12, 16, 6),
]
EDGE_CASE_AMOUNTS = [
    None,
    0.0,
    -0.004,
    1.005,
    -2.675,
    99999999.99,
    99999999.995,
    math.nan,
    math.inf,
]
LABELS = [
    ("Pantry", "Tea & Coffee"),
    ("a|b", "c"),
    ("a", "b|c"),
    (None, "Cups"),
    ("", "Cups"),
    ("Kitchen", None),
]
NAMES = [
    None,
    "",
    'Pot 12", "big"',
    "back\\slash\\",
    "two\r\nlines\n",
    "\uffee",
    "\U0001f375",
]
SUPPLIERS = [
    None,
    "",
    " ",
    "Caf\u00e9 Co",
    "Cafe\u0301 Co",
    " CAF\u00c9\tCO ",
    "Clay Works",
]
FILE_KEYS = ["x/1/f", "y/1/f", "bare"]
ITEMS = [None, "", "mug", "MUG", "mug ", "1e5", "pot", "jar", "tin"]


def generate_messy_tables(seed=7):
    """Generate rows for `write_tables`, skewed toward one item id, one order id and one line id."""
    rng = random.Random(seed)

    def weighted_choice(common, rare, rare_rate=0.2):
        return rng.choice(rare if rng.random() < rare_rate else common)

    def random_load_metadata():
        return {
            "ledger_key": rng.choice(FILE_KEYS),
            "loaded_at": rng.choice(LOAD_TIMES),
        }

    def random_timestamp():
        return weighted_choice(TIMES, BAD_TIMES, 0.1)

    def random_amount():
        return weighted_choice([1.6, 4.0, 10.0], EDGE_CASE_AMOUNTS)

    def random_flag():
        return weighted_choice([0], [None, 1, -2], 0.1)

    snapshots = [
        snapshot(
            weighted_choice(ITEMS + [f"i{n}" for n in range(20)], ["hot"], 0.4),
            random_timestamp(),
            name=weighted_choice(["Blue Mug"], NAMES + [None] * 4, 0.3),
            **dict(
                zip(
                    ("category_group", "category"),
                    weighted_choice(LABELS[:1], LABELS, 0.4),
                )
            ),
            supplier=weighted_choice(["Clay Works"], SUPPLIERS),
            price=weighted_choice([10.0], [12.5, *EDGE_CASE_AMOUNTS]),
            cost=weighted_choice([4.0], EDGE_CASE_AMOUNTS),
            gross_margin=rng.choice([None, 0.6, 0.12345, 100.0]),
            barcode=weighted_choice([None, ""], [f"b{n}" for n in range(60)]),
            **random_load_metadata(),
        )
        for _ in range(400)
    ]
    order_ids = [None, ""] + [f"o{n}" for n in range(150)]
    orders = [
        make_order(
            rng.choice(order_ids),
            random_timestamp(),
            opened=random_timestamp(),
            guest_count=rng.choice([None, -1, 2]),
            discount_amount=random_amount(),
            total=random_amount(),
            voided=random_flag(),
            **random_load_metadata(),
        )
        for _ in range(300)
    ] + [make_order("tab", **random_load_metadata()) for _ in range(3)]
    line_ids = [None] * 20 + [f"l{n}" for n in range(900)]
    lines = [
        make_line(
            weighted_choice(line_ids, ["same"], 0.3),
            weighted_choice([random_timestamp()], ["1899-12-31", "2025-11-30"], 0.02),
            order_id=weighted_choice(order_ids, ["tab"], 0.3),
            sent_date=random_timestamp(),
            item_id=weighted_choice(
                ITEMS * 4 + [f"i{n}" for n in range(80)], ["hot"], 0.3
            ),
            menu_item=rng.choice(NAMES),
            sales_category=rng.choice(LABELS)[1],
            gross_price=random_amount(),
            discount=random_amount(),
            net_price=random_amount(),
            qty=weighted_choice([1, 2], [None, 0, -1, 2**31 - 1], 0.1),
            void_flag=random_flag(),
            **random_load_metadata(),
        )
        for _ in range(1500)
    ]
    tables = {CATALOG.table: snapshots, ORDERS.table: orders, LINES.table: lines}
    files, ledger = _generate_files_and_ledger(rng, tables)
    return {
        "snapshots": snapshots + snapshots[:60],
        "orders": orders + orders[:30],
        "lines": lines + lines[:100],
        "files": files,
        "ledger": ledger,
    }


def _generate_files_and_ledger(rng, tables):
    files, ledger = [], []
    for day in range(20261201, 20261213):
        for feed in (CATALOG, ORDERS, LINES):
            text = render_export(
                feed,
                rng.sample(tables[feed.table], rng.choice([0, 3, 6])),
                lineterminator=rng.choice(["\n", "\r\n"]),
                quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_NONNUMERIC]),
            )
            variants = [
                text,
                f"\ufeff{text}",
                f"\r\n{text}\n",
                text.rstrip(),
                "",
                f"{text}1,2",
            ]
            name = rng.choice([feed.file_name] * 8 + [feed.file_name.upper()])
            path = f"x 1/{day}/{name}"
            content = rng.choice(variants)
            files.append(
                {"file_path": path, "file_mtime": 1.8e9 + 0.1, "content": content}
            )
            if rng.random() < 0.5:
                ledger.append(
                    {
                        "ledger_key": path,
                        "source_type": rng.choice([feed.table] * 4 + ["other"]),
                        "row_count": rng.choice([0, 3]),
                        "file_mtime": 1.8e9 + rng.choice([0.1, 0.0, 5.0]),
                        "ingested_at": rng.choice([None, *LOAD_TIMES]),
                    }
                )
    for key in ("x/1/f", "bare", "z/20260230/f", "z/20261130/sub/f", "/20261130/"):
        ledger.append(
            dict(ledger_key=key, source_type=ORDERS.table, row_count=1, file_mtime=0.0)
        )
    return files, ledger
