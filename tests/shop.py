"""A small e-commerce test dataset. All ids, names and events are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from brandloom.sources.inputs import INPUT_COLUMNS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

CRAWLER = "crawler"
CUSTOMERS = [f"c{number}" for number in range(24)] + ["C1", "", "c1 ", "고객"]
# Lexicographic and numeric order differ, and some codes differ only by a leading zero or space.
BRANDS = [
    "1",
    "2",
    "9",
    "10",
    "11",
    "20",
    "100",
    "101",
    "7",
    "07",
    " 7",
    "30",
    "31",
    "32",
]
CATEGORIES = [5, 40, 101, 102, 10001]
NEW_CATEGORY, RETIRED_CATEGORY = 50, 999
HISTORY_DAYS = ["20230902", "20240131", "20240222", "20240223", "20240228", "20240229"]


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_event(
    event_id: int, pcid, event_type, event_ts, received_ts=None, **fields
) -> tuple:
    """Build a shop_events row. Timestamps can be datetimes or ISO strings in UTC."""
    event_ts, received_ts = (
        parse_utc(ts) if isinstance(ts, str) else ts for ts in (event_ts, received_ts)
    )
    row = {
        "event_id": event_id,
        "pcid": pcid,
        "event_type": event_type,
        "event_ts": event_ts,
        **fields,
    }
    row["received_at"] = received_ts or event_ts
    return tuple(map(row.get, INPUT_COLUMNS["shop_events"]))


def write_table(path: Path, name: str, rows: Sequence[Sequence]) -> None:
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in INPUT_COLUMNS[name].items()}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all input tables to a directory. Any missing from `tables` are written empty."""
    for name in INPUT_COLUMNS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def _make_products() -> list[tuple]:
    regular_products = [
        (
            f"{brand_idx}{variant}",
            brand,
            CATEGORIES[(brand_idx + variant // 2) % len(CATEGORIES)],
        )
        for brand_idx, brand in enumerate(BRANDS, 1)
        for variant in range(3)
    ]
    return regular_products + [
        ("900", None, 5),
        ("901", "1", None),
        ("902", "2", RETIRED_CATEGORY),
        ("903", "retired", RETIRED_CATEGORY),
        ("904", "", 40),
        ("905", "9", NEW_CATEGORY),
    ]


def _make_events(rng: random.Random, product_ids: list) -> list[tuple]:
    event_types = (
        ["view"] * 8
        + ["section"] * 3
        + ["cart", "order"] * 2
        + ["VIEW", "view ", "", None]
    )
    rows = []
    for event_id in range(900):
        day = parse_utc("2024-03-01") + timedelta(
            days=rng.choice([1, 6, 7, 9, 12, 13, 14])
        )
        event_ts = day + timedelta(seconds=rng.randrange(86400))
        rows.append(
            make_event(
                event_id,
                CRAWLER if rng.random() < 1 / 3 else rng.choice([*CUSTOMERS, None]),
                rng.choice(event_types),
                event_ts if rng.random() < 0.97 else None,
                event_ts + timedelta(days=rng.choice([0] * 9 + [1])),
                prd_id=rng.choice(product_ids),
                sect_b_cd=rng.choice([*CATEGORIES, 777, None]),
                dwell_sec=rng.choice([None, -5, 0, 7, 30, 30, 200, 40000]),
                amount=rng.choice([None, -300, 0, 1200]),
                referrer=rng.choice([None, None, "line one\nline two"]),
            )
        )
    boundary_timestamps = [
        "1969-12-31 23:59:59.5",
        "2000-01-01 00:00:00",
        "2024-02-29 23:59:59.999999",
        "2024-03-01 00:00:00",
        "2024-03-07 23:59:59.999999",
        "2024-03-08 00:00:00",
        "2024-03-10 23:59:59",
        "2024-03-14 23:59:59.999999",
        "2024-03-15 00:00:00",
    ]
    for event_id, event_ts in enumerate(boundary_timestamps, 1000):
        rows.append(
            make_event(
                event_id, "c1", "view", event_ts, "2024-03-11", prd_id="10", dwell_sec=9
            )
        )
    for event_id, prd_id in enumerate(["10", "20", "30", "903"], 2000):
        rows.append(
            make_event(
                event_id, "newcomer", "view", "2024-03-14", prd_id=prd_id, dwell_sec=90
            )
        )
    rows += rng.choices(rows, k=40) + [rows[-1]] * 300
    rng.shuffle(rows)
    return rows


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build input tables with nulls, duplicates, negative counts, near-identical ids, delimiters
    in names, and key skew from a crawler that accounts for a third of the rows.
    """
    rng, products = random.Random(7), _make_products()
    product_ids = [row[0] for row in products] + ["withdrawn", None]
    counts = [None, 0, 0, 1, 1, 2, 3, 8]

    def generate_rows(num_rows: int, *column_values: Sequence) -> list[tuple]:
        customers = [*CUSTOMERS, None, *[CRAWLER] * (len(CUSTOMERS) // 2)]
        rows = [
            tuple(map(rng.choice, (customers, *column_values))) for _ in range(num_rows)
        ]
        return rows + rng.choices(rows, k=num_rows // 20)

    candidate_brands = [*BRANDS, "", "null", "unknown", "retired"]
    candidate_lists = [
        ",".join(rng.choices(candidate_brands, k=rng.randint(1, 14))) for _ in range(60)
    ]
    return {
        "shop_events": _make_events(rng, product_ids),
        "products": products,
        "daily_cust_brand": [
            *generate_rows(
                500, [*BRANDS, None], counts, counts, [*counts, -1], HISTORY_DAYS
            ),
            ("c1", "1", None, None, None, "20240229"),
            ("lone", "1", 4, 1, 0, "20240222"),
            ("opposed", "1", 9, 0, 0, "20240229"),
            ("opposed", "2", 1, 5, 0, "20240229"),
            ("c2", "2", 1, 0, 0, ""),
            ("c2", "2", 1, 0, 0, "2024/02=28"),
        ],
        "daily_prd_view_cnt": generate_rows(400, product_ids, counts, HISTORY_DAYS),
        "daily_sect_view_cnt": [
            *generate_rows(130, [*CATEGORIES, None], counts, HISTORY_DAYS),
            (None, NEW_CATEGORY, None, "20240229"),
            ("idle", 5, 0, "20240222"),
            ("halves", 5, 1, "20240222"),
            ("halves", 40, 19, "20240222"),
            ("halves", 10001, 180, "20240222"),
            ("corrected", 5, 3, "20240222"),
            ("corrected", 40, -1, "20240223"),
            ("cancelled", 5, 3, "20240222"),
            ("cancelled", 5, -3, "20240229"),
        ],
        "deal_items": list(
            enumerate(rng.choices([*BRANDS[:-1], "nameless", "", None], k=150))
        ),
        "brand_info": [
            *((brand, f"Brand {brand}") for brand in BRANDS[2:] if brand != "31"),
            ("1", "Up^Down"),
            ("2", ""),
            ("9", "Brand 9"),
            ("10", "brand 10"),
            ("11", ' Salt, "Pepper"\t\n'),
            ("20", "\U0001f600"),
            ("20", "Ａ"),
            ("31", None),
            (None, "Codeless"),
        ],
        "scope_customers": [
            (customer_id,)
            for customer_id in [
                *CUSTOMERS[1:],
                CRAWLER,
                CRAWLER,
                None,
                "absent",
                "newcomer",
                "lone",
            ]
            + ["opposed", "idle", "halves", "corrected", "cancelled"]
        ],
        "candidate_lists": [
            *generate_rows(70, [*candidate_lists, None, "", ",1,"]),
            ("halves", ",".join(["9"] * 12)),
            ("corrected", "32,unknown"),
        ],
        "brand_target": [
            *generate_rows(
                400, [*BRANDS, "unknown", None], [0, 0, 0, 1, 1, 1, -1, None]
            ),
            *[("c3", "9", 1)] * 60,
        ],
        "daily_brand_target": generate_rows(
            400,
            [*BRANDS, "unknown", None],
            [0, 0, 1, 1, -1, None],
            [*HISTORY_DAYS, "20240301"],
        ),
    }
