"""Synthetic tables for a small retailer, filled with edge-case rows for the tests."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

from rackrank.sources.schemas import ARTICLE_ATTRIBUTES
from tests.support import day, write_tables

NAN, INF = float("nan"), float("inf")

HEAVY_CUSTOMER_ID = "b" * 64
CUSTOMER_IDS = [f"{i * 0x9E3779B97F4A7C15:064x}" for i in range(1, 25)]
EDGE_CASE_CUSTOMER_IDS = [
    "",
    " ",
    "2a",
    CUSTOMER_IDS[0].upper(),
    f" {CUSTOMER_IDS[1]}",
    f"{CUSTOMER_IDS[2]}\n",
    'comma, and "quote"',
    "two\r\nlines",
    "#hash\ttab",
    "customer_id",
    "köpare-😀-8000000000000000",
]
ARTICLE_IDS = [0, 7, 99_999_999_999, 2**63 - 1, *range(108_775_001, 108_775_041)]
UNKNOWN_ARTICLE_IDS = [555, 4_300_000_000]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "nan",
    "null",
    "  padded  ",
    '"',
    '""',
    '"quoted"',
    'say "hi", ok',
    "ends in a backslash\\",
    'back\\"slash',
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nkinds\r\n",
    "\n",
    "tab\tand\x00nul",
    "\ufeffmark\u2028separator",
    "#no comment",
    "\u00e9 and e\u0301",
    "😀" * 90,
    "long " * 5000,
]


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    audience_ids = [
        *CUSTOMER_IDS[3:],
        *EDGE_CASE_CUSTOMER_IDS,
        CUSTOMER_IDS[5],
        None,
        "nobody",
    ]
    return write_tables(
        output_dir,
        purchases=_generate_purchases(rng),
        purchase_feed=_generate_purchase_feed(rng),
        customers=_generate_customers(rng),
        audience=[{"customer_id": customer_id} for customer_id in audience_ids],
        articles=_generate_articles(rng),
        article_images=_generate_images(rng),
        article_vectors=_generate_vectors(rng),
        network_weights=_generate_weights(rng),
    )


def _generate_purchases(rng: random.Random) -> list[dict]:
    """Generate skewed purchases: one customer and one article each have about a third of the rows.

    The purchase history ends on a Friday and has a one-week gap.
    """
    customer_ids = CUSTOMER_IDS + EDGE_CASE_CUSTOMER_IDS
    article_ids = [*ARTICLE_IDS[:-5], *UNKNOWN_ARTICLE_IDS]
    day_offsets = [*range(4, 14), *range(4, 7), *range(21, 40), 100, 520, 521, 700]
    rows = [
        {
            "t_dat": day(rng.choice(day_offsets)),
            "customer_id": (
                HEAVY_CUSTOMER_ID if rng.random() < 1 / 3 else rng.choice(customer_ids)
            ),
            "article_id": (
                ARTICLE_IDS[4] if rng.random() < 1 / 3 else rng.choice(article_ids)
            ),
            "price": rng.choice(
                [None, NAN, INF, -INF, 0.0, -0.0, -9.5, 1e12, *range(5, 60)]
            ),
            "sales_channel": rng.choice(["web", "store", None, "", 'pop-up,\n"north"']),
        }
        for _ in range(700)
    ]
    rows += rows[:40]
    rows += [{**rows[i], field: None} for i, field in enumerate(list(rows[0]) * 3)]
    rows.append({"t_dat": day(-30), "article_id": ARTICLE_IDS[5], "price": -20.0})
    for count in range(1, 5):
        base_row = {"t_dat": day(7 - count), "customer_id": f"light-{count}"}
        rows += [
            {**base_row, "article_id": article_ids[-i]} for i in range(1, count + 1)
        ]
    rows.append({"t_dat": day(30), "customer_id": "loner", "article_id": 31})
    row_numbers = rng.sample(range(-2000, 2000), len(rows))
    return [
        {**row, "row_no": row_number * 2**40}
        for row, row_number in zip(rows, row_numbers)
    ]


def _generate_purchase_feed(rng: random.Random) -> list[dict]:
    """Generate raw point-of-sale CSV lines, malformed ones first, with one file delivered twice."""
    customer = CUSTOMER_IDS[4]
    lines = [
        None,
        "",
        " ",
        f"2020-09-20,{customer},7,1.5",
        f"2020-09-20,{customer},7,1.5,web,extra",
        f'2020-09-20,{customer},7,1.5,we"b',
        f'2020-09-20,{customer},7,1.5,"web"x',
        f'2020-09-20,{customer},7,1.5,"open',
        f'"2020-09-20","{customer}","0000000007","","a ""b"", c"',
        f'2020-09-20,{customer},7,-0.0,""',
        f'2020-09-20,{customer},7,1,""""',
        f'2020-09-20,{customer},7,1,"' + 'x""' * 20_000 + '"',
        f"2020-09-20,{customer},7,1,two\nlines",
        f"2020-09-20,{customer.upper()},999999999999999999,00012.50, web ",
        f'2020-09-20,"a,\n{"f" * 16}",0,,',
        f"1500-02-28,{customer},7,1,web",
        f"2020-02-29,{customer},7,1,web",
        *(
            f"{date},{customer},7,1,web"
            for date in (
                "2021-02-29",
                "2020-9-20",
                " 2020-09-20",
                "2020-09-20\n",
                "0000-01-01",
                "",
            )
        ),
        *(
            f"2020-09-20,{bad_id},7,1,web"
            for bad_id in ("", "f" * 15, f"{customer}\n", f"{customer} ")
        ),
        *(
            f"2020-09-20,{customer},{bad_id},1,web"
            for bad_id in ("", "-7", "7.0", "٧", "1" * 19, "7\n")
        ),
        *(
            f"2020-09-20,{customer},7,{price},web"
            for price in ("1.", ".5", "+1", "1e3", "NaN", "-")
        ),
    ]
    lines += [
        f"{day(rng.choice([0, 1, 5, 6, 60]))},{rng.choice([*CUSTOMER_IDS, HEAVY_CUSTOMER_ID, 'c' * 16])},"
        f"{rng.choice([*ARTICLE_IDS[4:], 12345]):010d},{rng.randint(1, 90)}.99,store"
        for _ in range(120)
    ]
    lines.append(f"{day(0)},{'d' * 16},12345,1,web")
    file_names = ["a/till-1.csv", "Z/till-2.csv", "é/till 3.csv"]
    rows = []
    for i, file_name in enumerate(file_names):
        exported_at = dt.datetime(2020, 9, 20 + i, 23 * (i % 2), tzinfo=dt.UTC)
        content = [
            "t_dat,customer_id,article_id,price,sales_channel",
            *lines[i :: len(file_names)],
        ]
        rows += [
            {
                "file_name": file_name,
                "line_no": line_no,
                "exported_at": exported_at,
                "raw_line": line,
            }
            for line_no, line in enumerate(content)
        ]
    return [*rows, *rows[:50], {**rows[0], "file_name": "header-only.csv"}]


def _generate_customers(rng: random.Random) -> list[dict]:
    null_markers = [None, "", "nan", "NaN", "None", "NONE"]
    statuses = [*null_markers, "ACTIVE", "active", "LEFT CLUB", "a.b`c"]
    frequencies = [*null_markers, "Monthly", "Monthly ", "Ａ", "😀"]
    customer_ids = [
        *CUSTOMER_IDS[:-3],
        *EDGE_CASE_CUSTOMER_IDS,
        "light-2",
        "light-3",
        *[HEAVY_CUSTOMER_ID] * 20,
    ]
    rows = [
        {
            "customer_id": (
                rng.choice(customer_ids) if i >= len(customer_ids) else customer_ids[i]
            ),
            "fn": (flag := rng.choice([None, "1", "1", "", "nan"])),
            "active": flag,
            "club_member_status": rng.choice(statuses),
            "fashion_news_frequency": rng.choice(frequencies),
            "age": rng.choice(
                [None, NAN, INF, -3.0, 0.0, 1e-5, 19.99, 120.0, *range(16, 50)]
            ),
            "postal_code": rng.choice([None, *(f"{code:05d}" for code in range(80))]),
        }
        for i in range(170)
    ]
    rows[5] |= {"club_member_status": "seen once", "age": 33.0}
    rows[6] |= {"club_member_status": "never with an age", "age": None}
    return rows


def _generate_articles(rng: random.Random) -> list[dict]:
    rows = []
    for i, article_id in enumerate(rng.sample(ARTICLE_IDS, len(ARTICLE_IDS))):
        row = {
            column: rng.choice(
                [None, "-1", *(f"0{level}" for level in range(column_index + 1))]
            )
            for column_index, column in enumerate(ARTICLE_ATTRIBUTES)
        }
        row |= {
            "article_id": article_id,
            "prod_name": EDGE_CASE_TEXTS[-i % len(EDGE_CASE_TEXTS)],
            "index_code": (index_code := rng.choice("AB")),
            "index_name": f"Index {index_code}",
            "index_group_name": rng.choice(["Ladies", "ladies "]),
            "section_no": None,
            "section_name": f"only article {i}",
            "garment_group_name": "the same for all",
            "detail_desc": EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)],
        }
        rows.append(row)
    return rows


def _generate_images(rng: random.Random) -> list[dict]:
    """Generate fake images (random bytes between JPEG markers), including some corrupt files."""
    valid_paths = [
        f"images/{f'{article:010d}'[:3]}/{article:010d}.jpg"
        for article in [*ARTICLE_IDS[:-8], 555]
    ]
    nonstandard_paths = [
        "images/010/0108775040.JPG",
        "images/011/0108775039.jpg",
        "images/010/108775038.jpg",
        "images/new uploads/deep/0108775037.jpg",
        "images/_drafts/.hidden.jpg",
        "images/100%20 [a]+{b}:é.jpg",
        "images/folder.jpg/notes.txt.gz",
    ]
    corrupt_images = [b"", b"\xff", b"\xff\xd8cut", b"\xff\xd8\xff\xd9"]
    return [
        {
            "image_path": path,
            "modified_at": dt.datetime(2020, 9, 1, tzinfo=dt.UTC),
            "image_bytes": (
                corrupt_images.pop()
                if i % 7 == 5 and corrupt_images
                else _generate_fake_jpeg(rng)
            ),
        }
        for i, path in enumerate(valid_paths + nonstandard_paths)
    ]


def _generate_fake_jpeg(rng: random.Random) -> bytes:
    return b"\xff\xd8" + rng.randbytes(rng.randint(5, 300)) + b"\xff\xd9"


def _generate_vectors(rng: random.Random) -> list[dict]:
    def generate_vector(offset: float) -> list[float]:
        return [offset + rng.gauss(0, 1 / (1 + dim)) for dim in range(512)]

    text_vectors = [generate_vector(0.0) for _ in range(6)]
    rows = [
        {
            "article_id": article,
            "image_vec": generate_vector(0.25),
            "text_vec": rng.choice(text_vectors),
        }
        for article in [*ARTICLE_IDS[1:], 555, 556]
    ]
    invalid_vectors = [
        None,
        [],
        [1.0] * 511,
        *([1.0] * 511 + [bad] for bad in (None, NAN, INF, -INF)),
    ]
    for i, vector in enumerate([*invalid_vectors, *invalid_vectors, [0.0] * 512]):
        rows[4 + i]["text_vec" if i < len(invalid_vectors) else "image_vec"] = vector
    rows[25]["image_vec"] = rows[26]["image_vec"]
    return [*rows, *rows[::5], *[rows[30]] * 20]


def _generate_weights(rng: random.Random) -> list[dict]:
    rows = [
        {"article_id": article, "weights": [rng.gauss(0, 1) for _ in range(32)]}
        for article in [*ARTICLE_IDS[:-2], 557]
    ]
    invalid_weights = [
        [],
        [1.0] * 33,
        *([1.0] * 31 + [bad] for bad in (None, NAN, INF)),
    ]
    for i, weights in enumerate(
        [*invalid_weights, [0.0] * 32, *[rows[4]["weights"]] * 14]
    ):
        rows[8 + i]["weights"] = weights
    return rows
