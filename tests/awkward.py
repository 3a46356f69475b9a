"""A small synthetic source dataset with edge-case rows in every table."""

import json
import random
from datetime import datetime, timedelta

KEYED_FILE = "keyed_specs_20240202_000000.json"

CATEGORIES = [
    ("CAT-1", "Phones"),
    ("CAT-2", "Phones"),
    ("CAT-10", None),
    ("CAT-3", "NA"),
    ("CAT-9", "Unused"),
]

STORES = [
    ("ST-1", "North", "Aby", "Norland"),
    ("ST-2", "North", None, "NORLAND"),
    ("ST-10", ' Quay, "old" ', "Öby", None),
    ("ST-3", "null", "", "Unknown"),
    ("ST-4", "Never open", "Cby", " Norland "),
]

CUSTOMERS = [
    (5_000_000_001, "Ann Aa", "34", "710"),
    (5_000_000_002, "Ann Aa", None, "n/a"),
    (7, 'Bo "B"\r\nBee,\nc/o \\', " 51 ", ""),
    (8, None, "forty", "655.5"),
    (9, "😀 Cy", "007", None),
    (10, "Never buys", "20", "500"),
]

EMPLOYEES = [
    (1, "Di", "Dee"),
    (2, " Ed", None),
    (3, None, "Eff"),
    (40, "NA", "Gee "),
    (41, "Idle", "One"),
]

PRODUCTS = [
    ("P-1", "Kelvora Arc One", "CAT-1", "01/31/2020", "849", "arc-1"),
    ("P-2", "Kelvora Arc One", "CAT-2", None, "10.125", "arc-27"),
    ("P-10", 'Bolt 27" Kit, boxed', "CAT-10", None, "$849", "arc-27"),
    ("P-3", None, "CAT-1", None, " 2e2 ", "nameless"),
    ("P-4", "Unknown", "CAT-3", None, "-5", " \t"),
    ("P-5", "Çedar Edge+", "CAT-X", None, "99.99", " \t"),
    ("P-6", " Dune ", None, None, None, " dune "),
    ("P-7", "Kelvora Elm Kelvora Max", "CAT-2", None, "9999999.99", None),
    ("P-8", "NA", "CAT-1", None, "N/A", "null"),
    ("P-9", "arc-1", "CAT-1", None, "1e10", "text-status"),
    ("P-11", "Fir", "CAT-2", None, "3", "no-data"),
    ("P-12", "\u00a0", "CAT-2", None, "4", "cut-off"),
    ("P-13", "\u00a0", "CAT-2", None, "5", "timeout"),
]

DATES = [
    "2024-01-02",
    "02-01-2024",
    "03/04/2024",
    "09/17/2023",
    "1.2.2022",
    " 2023/12/31 ",
    "20240229",
    "18 jAN 2024",
    "2024-01-18T09:30:00",
    "18-01-2024 09:30",
    "2024-04-23",
    "2024-04-22",
    "31.1.2024",
    "31-02-2023",
    "14/03/23",
    "2100-01-01",
    "pending",
    "NA",
    "",
    None,
]
QUANTITIES = [
    "1",
    "1",
    "2",
    "-1",
    "2.5",
    " 3 ",
    "0.125",
    "1e1",
    "007",
    "0",
    "two",
    "1,000",
    "NaN",
    "",
    None,
]
LANDING_TIMES = [
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 1, 1),
    datetime(2024, 1, 3, 1),
    datetime(2024, 1, 4),
    datetime(2024, 11, 30, 23),
]


def _sales() -> list[tuple]:
    choice = random.Random(1).choice
    product_ids = (
        ["P-1"] * 8 + [product[0] for product in PRODUCTS[:-1]] + ["p-1", "P-1 ", None]
    )
    store_ids = ["ST-1"] * 4 + ["ST-2", "ST-10", "ST-3", "ST-X", None]
    customer_ids = [customer[0] for customer in CUSTOMERS[:-1]] + [99, None]
    sales = [
        (
            f"SL-{choice(range(1, 150))}",
            choice(DATES),
            choice(store_ids),
            choice(product_ids),
            choice(QUANTITIES),
            choice(customer_ids),
            choice([1, 2, 3, 99, None]),
            choice(LANDING_TIMES),
        )
        for _ in range(300)
    ]
    redelivered = [(*sale[:-1], datetime(2024, 12, 1)) for sale in sales[:6]]
    duplicates = [
        ("SL-500", "2024-01-02", "ST-1", "P-1", "1", 7, 1, LANDING_TIMES[1])
    ] * 100
    return (
        sales
        + redelivered
        + duplicates
        + [("NA", "2024-01-02", "ST-1", "P-11", "1", None, None, LANDING_TIMES[0])]
    )


def _claims() -> list[tuple]:
    choice = random.Random(2).choice
    sale_ids = [f"SL-{i}" for i in range(0, 150, 3)] + [None, "NA", "SL-500"]
    statuses = ["Completed", "completed", " Pending", "Unknown", None]
    claims = [
        (
            f"CL-{choice(range(40))}",
            choice(DATES),
            choice(sale_ids),
            choice(statuses),
            choice(LANDING_TIMES),
        )
        for _ in range(90)
    ]
    return (
        claims
        + claims[:5]
        + [
            ("CL-77", "2025-06-01", sale_id, None, LANDING_TIMES[1])
            for sale_id in sale_ids[-3:]
        ]
    )


def _build_snapshots() -> list[tuple]:
    choice = random.Random(3).choice
    times = [
        datetime(2022, 2, 1, 2),
        datetime(2023, 9, 17, 23),
        datetime(2024, 1, 2, 1),
        datetime(2024, 1, 2, 5),
        datetime(2024, 4, 23),
    ]
    return [
        (
            product[0],
            choice([product[1]] * 4 + [None]),
            product[2],
            choice(["01/01/2020", None]),
            choice(["849", "849", "849.00", "850", "junk", None]),
            choice([product[5]] * 5 + ["other"]),
            time,
        )
        for time in times
        for product in [
            *PRODUCTS[:10],
            ("P-99", "Withdrawn", "CAT-1", None, None, None),
        ]
        if choice([True, True, False])
    ]


# Several of these documents are intentionally malformed or use unexpected types.
_CURRENT_DOCUMENTS = [
    '{"csv_product_name": "Kelvora Arc One", "chipset": "Zed 2", "ram": "8GB RAM", "battery": 5000,'
    ' "storage_options": "", "storage": "64GB storage, no card slot", "display_size": 6.0}',
    '{"csv_product_name_reference": "Kelvora Arc One", "csv_product_name": "other", "chipset": "root",'
    ' "specs": {"ram": "RAM", "camera": {"wide": 12, "main": "48MP"}, "storage_options": ["1TB", "2TB"]}}',
    '{"csv_product_name_reference": 0, "csv_product_name": "Fir", "specs": {}, "chipset": "", "ram": "0"}',
    '{"csv_product_name": " Dune ", "specs": ["leaflet"], "chipset": "hidden"}',
    '{"csv_product_name": "Bolt 27\\" Kit, boxed", "specs": "{\\"ram\\": \\"1GB\\"}", "chipset": "hidden"}',
    '{"csv_product_name": "NA", "specs": false, "chipset": "Ümber", "ram": "\\u00a06GB ram\\t", "storage": 0}',
    '{"csv_product_name": "fir", "ram": 8}',
    '{"csv_reference": "Fir", "chipset": "Zed 10", "Battery": "ignored", "ram": 0}',
    '{"csv_product_name": "Fir", "chipset": "cut o',
    "[]",
]
DOCUMENTS = [
    *(
        (doc_id, KEYED_FILE, text)
        for doc_id, text in enumerate(_CURRENT_DOCUMENTS, start=1)
    ),
    (
        20,
        "keyed_specs_20240101_000000.json",
        '{"csv_product_name": "Fir", "chipset": "old"}',
    ),
    (
        21,
        "keyed_specs_20250101_000000.json.tmp",
        '{"csv_product_name": "Fir", "chipset": "stray"}',
    ),
    (22, "search_specs_20250101_000000.json", "{}"),
    (
        23,
        "search_specs_20250101_000000.json",
        '{"csv_product_name_reference": "Fir", "specs": null}',
    ),
]

CATALOGUE = [
    ("Kelvora Arc One", '{"model": "Arc", "source": "old", "weight": 1.5}'),
    ("Fir", '{"model": null, "tags": ["a", {"b": null}]}'),
    (" Dune ", "{}"),
    ("NA", None),
    ("boxed KIT bolt-27", "[1]"),
    ("Bolt 27 Kit", '{"model": "cut o'),
    ("Kit Bolt 27 boxed", "{}"),
    ("çedar EDGE pro", "{}"),
    ("Cedar Edge", "{}"),
    ("Kelvora", "{}"),
]


def _make_response(route: str, key: str, body, status: int = 200) -> tuple:
    return key, route, status, body if isinstance(body, str) else json.dumps(body), None


RESPONSES = [
    _make_response(
        "by_key",
        "arc-1",
        {"status": 200, "data": {"model": "Arc", "source": 1, "chipset": "Zed 2"}},
    ),
    _make_response(
        "by_key",
        "arc-27",
        {"status": 200, "data": {"model": 27, "specs": {"chipset": "NA"}, "x": None}},
    ),
    _make_response(
        "by_key",
        "nameless",
        {"status": 200, "data": {"chipset": "Zed 1", "note": "two\nlines \u2028"}},
    ),
    _make_response("by_key", "null", {"status": 200, "data": {"chipset": "Zed 3"}}),
    _make_response("by_key", " \t", {"status": 200, "data": {"model": "blank key"}}),
    _make_response(
        "by_key", " dune ", {"status": 200, "data": {"model": "Dune"}}, status=203
    ),
    _make_response("by_key", "text-status", {"status": "200", "data": {"model": "x"}}),
    _make_response("by_key", "no-data", {"status": 200, "data": {}}),
    _make_response("by_key", "cut-off", '{"status": 200, "data": {"model": "x"}'),
    ("timeout", "by_key", None, None, "timed out"),
    _make_response(
        "list_search", "Arc+One", [{"id": 12, "slug": "unused"}, {"id": "second"}]
    ),
    _make_response("list_search", "Elm+Max", [{"id": 0, "slug": "elm"}]),
    _make_response(
        "list_search", "Çedar+Edge+", [{"id": "", "slug": None}, {"id": 12}]
    ),
    _make_response("list_search", "+Dune+", {"hits": [{"id": 12}]}),
    _make_response("list_search", "Fir", [{"id": "listed"}]),
    _make_response("list_detail", "12", {"model": "Arc by list", "source_api": "old"}),
    _make_response("list_detail", "elm", {}),
    _make_response("list_detail", "listed", [{"model": "in an array"}]),
    _make_response(
        "envelope_search",
        "Arc One",
        {"status": "success", "data": [{"Product": {"id": 5, "Model": None}}]},
    ),
    _make_response(
        "envelope_search",
        " Dune ",
        {"status": "success", "data": [{"Product": {"id": "", "Model": "D"}}]},
    ),
    _make_response(
        "envelope_search",
        "Elm Max",
        {"status": "success", "data": [{"Product": {"id": 5}}]},
    ),
    _make_response(
        "envelope_search",
        "Fir",
        {"status": "error", "data": [{"Product": {"id": 5, "Model": "F"}}]},
    ),
    _make_response(
        "envelope_detail", "5", {"status": "success", "model": {"name": "Arc"}}
    ),
    _make_response("envelope_detail", "", {"model": "Dune"}),
    _make_response("device_list", "a", [{"id": 1}], status=500),
    _make_response("device_list", "b", [{"id": 1}, 2]),
    _make_response("device_list", "c", []),
    _make_response(
        "device_list",
        "d",
        [{"name": 'A "1", b', "id": 1, "Name": None}, {"id": 2, "extra": None}, {}],
    ),
    _make_response("device_list", "e", [{"id": [3], "name": True}] * 2),
]


def _build_lake_files() -> list[tuple]:
    files = {
        ("r1", "products_20240101_000000.csv"): (
            '\ufeff"Price", spec_key ,Product_ID,Price,Note\r\n007,k,P-1,9,x\r\n\r\n"NA","", P-2 \r\n'
            '1,2,3,4,5,6\r\n"a ""b"",\r\nc",",",P-3,,\r\n \r\n""\r\n'
        ),
        ("r1", "products_20240102_000000.csv"): "Product_ID,SPEC_KEY\nP-1,k\n",
        ("r1", "products_20240103_000000.csv.tmp"): "spec_key\nk\n",
        ("r1", "sales_20240109_000000.csv"): "sale_id\nolder by time\n",
        (
            "r1",
            "sales_20240101_000000.csv",
        ): "\n\nquantity,sale_id,x\n1,S-1,y\n1,S-1,y\nnull\n1,2,3,4",
        ("r1", "warranty_20240101_000000.csv"): "claim_id,sale_id\nC-1,S-1\n",
        ("r1", "warranty_20240102_000000.csv"): "",
        (
            "r1",
            "keyed_specs_20240101_000000.json",
        ): '[\n {"model": 1.5, "a": null}, null, "1", 1, [], true, {}\n]',
        ("r1", "search_specs_20250101_000000.json"): '[{"model": "cut o',
        ("r2", "sales_20240101_000000.csv"): "sale_id\nS-2\n",
        ("r2", "sales_20240102_000000.csv"): "SALE_ID\nS-3\n",
        (
            "r2",
            "warranty_20240102_000000.csv",
        ): 'sale_id,claim_id\nS-2,C-2\nS-2,C-2\n"N/A"\n1,2,3\n',
        ("r2", "warranty_20240101_000000.csv"): "claim_id\nC-0\n",
        ("r2", "stores_20240101_000000.csv"): "Country,City,Store_Name,Store_ID\nX\n",
        ("r2", "search_specs_20240101_000000.json"): "[]",
        ("r2", "search_specs_20240102_000000.json"): "[1] [2]",
        ("r3", "warranty_20240101_000000.csv"): "claim_id\nC-3\n",
        ("r3", "warranty_20240102_000000.csv"): "sale_id\nS-3\n",
        ("r3", "lone.json"): '{"model": "no array"}',
        ("r4", "notes.txt"): "nothing to load",
    }
    start = datetime(2024, 6, 1)
    return [
        (name, folder, start + timedelta(hours=position // 2), text)
        for position, ((folder, name), text) in enumerate(files.items())
    ]


TABLES = {
    "feed_sales": _sales(),
    "feed_warranty": _claims(),
    "feed_products": PRODUCTS,
    "feed_stores": STORES,
    "feed_category": CATEGORIES,
    "feed_customers": CUSTOMERS,
    "feed_employees": EMPLOYEES,
    "product_snapshots": _build_snapshots(),
    "spec_documents": DOCUMENTS,
    "spec_catalogue": CATALOGUE,
    "spec_responses": RESPONSES,
    "lake_files": _build_lake_files(),
}
