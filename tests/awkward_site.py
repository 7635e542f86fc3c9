"""A small test site that covers edge-case rows. All data, including the corrupt lines, is synthetic."""

import random
from datetime import datetime, timedelta, timezone
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq

from linkrank.plans.skew import ROWS_PER_PIECE_SETTING
from linkrank.sources.tables import SCHEMAS

# Use a low hot-key threshold and a session time zone whose hour and day boundaries differ from UTC.
EDGE_CASE_SETTINGS = {
    ROWS_PER_PIECE_SETTING: 6,
    "spark.sql.session.timeZone": "Asia/Kolkata",
}

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

MONDAY = datetime(2025, 3, 3, tzinfo=timezone.utc)
LOWEST, HIGHEST = -(2**63), 2**63 - 1
HUB, FAVORITE = 1, 2

# Fixed structures around the randomly generated core (pages 1 to 40).
PERIPHERAL_LINKS = [
    *[
        (50, 51),
        (51, 3),
        (4, 52),
        (52, 53),
        (53, 54),
        (53, 54),
    ],  # chains into and out of the core
    *[(50, 55), (55, 52), (51, 56), (57, 53), (58, 56)],  # bow-tie tube and tendrils
    *[(5, 60), (60, 61), (61, 62), (62, 60), (6, 63), (63, 63)],  # spider traps
    *[
        (7, 64),
        (64, 65),
        (65, 64),
        (65, 66),
        (66, 67),
        (67, 68),
        (68, 67),
    ],  # two chained cycles
    *[
        *pairwise(range(300, 308)),
        *((page + 1, page) for page in range(300, 308, 2)),
    ],  # four chained cycles
    *[
        (70, 71),
        (71, 70),
        (72, 72),
        (LOWEST, HIGHEST),
        (HIGHEST, 0),
        (0, -1),
    ],  # isolated components and extreme ids
    *[(src, dst) for src in (80, 81, 82) for dst in range(10, 22)],  # mirror pages
    *[(83, dst) for dst in range(11, 23)],
]

EDGE_CASE_LINES = [
    *[
        "5",
        "5:",
        "5::2",
        "+9: 007 -2",
        " 8 :2\t 3 ",
        "7: 2 2 7: note",
        "99:",
        f"{LOWEST}: {HIGHEST}",
    ],
    *[
        "",
        " \t",
        ":",
        "a: 1",
        "1 2: 3",
        "1: 2,3",
        "1: 2.0",
        "1: -",
        "1: 2\u00a03",
        f"1: {HIGHEST + 1}",
    ],
]
VERDICTS = [None, "good", "good", "spam", "Spam"]
WORDS = [
    "Red",
    "red",
    "fox",
    "FOX_den",
    "Übel",
    "e\u0301te",
    "река",
    "\U00020000",
    "a, b",
    "(x)",
    " ",
    "",
]


def links():
    """Return resolved links skewed toward one hot source and one hot destination."""
    rng = random.Random(7)
    core_links = [(rng.randint(1, 40), rng.randint(1, 40)) for _ in range(130)]
    skewed_links = [(HUB, page) for page in range(2, 41)] + [
        (page, FAVORITE) for page in range(1, 41)
    ]
    return (
        core_links
        + skewed_links
        + [(HUB, FAVORITE)] * 60
        + [(FAVORITE, HUB)]
        + PERIPHERAL_LINKS
    )


def _to_file_rows(prefix, lines):
    rows, offsets = [], {}
    for index, line in enumerate(lines):
        file_name = f"{prefix}-{'b' if index > len(lines) // 3 else 'a'}.txt"
        rows.append((file_name, offsets.get(file_name, 0), line))
        offsets[file_name] = offsets.get(file_name, 0) + len(line.encode()) + 1
    return rows


def tables():
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(11)
    graph = links()
    pages = sorted({page for link in graph for page in link} - {57} | {90, 91})

    def random_text():
        return " ".join(rng.choices(WORDS, k=rng.randint(1, 3)))

    def format_link_line(src):
        return f"{src}: " + " ".join(
            str(dst) for link_src, dst in graph if link_src == src
        )

    def generate_events(count, make_fields):
        """Generate events with some duplicates. Few distinct timestamps are used, to force ties and boundary cases."""
        rows = []
        for row_id in range(count):
            ts = MONDAY + timedelta(
                days=rng.choice([0, 1, 6, 7, 21]), minutes=rng.randrange(-30, 120, 15)
            )
            rows.append(
                (
                    row_id,
                    *make_fields(),
                    ts,
                    ts + timedelta(minutes=rng.choice([0, 10, 11, 20_000])),
                )
            )
        return rows + rng.sample(rows, count // 5)

    def random_edit():
        link = rng.choice(
            [
                (HUB, FAVORITE),
                rng.choice(graph),
                (rng.choice(pages), 9),
                (3, rng.choice([None, 3, 95])),
            ]
        )
        return *link, rng.choice(
            ["add", "add", "add", "add", "remove", "remove", "Add"]
        )

    def random_visit():
        src, dst = rng.choice(
            [(HUB, FAVORITE), rng.choice(graph), (None, rng.choice(pages))]
        )
        return rng.choice([1, 1, 1, None, *range(2, 8)]), dst, src

    def random_fetch():
        lines = [
            None,
            rng.choice(EDGE_CASE_LINES),
            f"{rng.choice([1, 1, 3, 5, 96])}: {rng.randint(1, 9)} 4 4",
        ]
        return rng.choice(["ok", "ok", "gone", "error", "OK"]), rng.choice(lines)

    titles = {
        page: f"{random_text()} {page}" if page % 3 else rng.choice(["", " ", "Red"])
        for page in range(1, 76)
    }
    title_overrides = {5: "two\r\nlines", 7: None, 8: titles[10]}
    redirects = {
        30: 31,
        31: 32,
        32: 33,
        34: 35,
        35: 34,
        36: 34,
        37: 37,
        38: 404,
        **dict.fromkeys(range(20, 29), 2),
    }
    edit_burst = [
        (1_000 + src, src, 8, "add", *[MONDAY + timedelta(minutes=4 * src)] * 2)
        for src in range(1, 20)
    ]
    last_day = [MONDAY + timedelta(days=22)] * 2
    page_churn_edits = [
        (2_000, 72, 72, "remove", *last_day),
        (2_001, 4, 97, "add", *last_day),
    ]
    dump_lines = [
        format_link_line(src) for src in pages if src < 80 or 300 <= src < 400
    ]
    rows = {
        "link_lines": _to_file_rows(
            "links", dump_lines + EDGE_CASE_LINES + ["3: 2"] * 9
        ),
        "title_lines": _to_file_rows("titles", list(titles.values())),
        "page_links": [
            (*link, rng.choice([None, random_text(), " See\t ALSO "]))
            for link in [*graph, (1, None), (92, None)]
        ],
        "page_titles": [
            (page, (titles | title_overrides).get(page), redirects.get(page))
            for page in pages
        ],
        "page_topics": [
            (rng.choice(pages), rng.choice([None, "", "art", "Art", "art", "a/b"]))
            for _ in range(90)
        ],
        "page_reviews": [
            (row_id, rng.choice(pages), rng.choice(VERDICTS), MONDAY)
            for row_id in range(60)
        ],
        "watched_pages": [(page, None) for page in (HUB, 50, 54, 72, 404, LOWEST)],
        "search_terms": list(
            enumerate(
                [
                    None,
                    "",
                    "?!",
                    "RED",
                    " red ",
                    "fox, red",
                    "den",
                    "ÜBEL",
                    "река",
                    "nothing",
                ]
            )
        ),
        "recrawl_lines": generate_events(90, random_fetch),
        "link_edits": generate_events(300, random_edit) + edit_burst + page_churn_edits,
        "page_visits": generate_events(300, random_visit),
    }
    return {name: rng.sample(table, len(table)) for name, table in rows.items()}


def write_rows(path, table, rows):
    """Write tuples as a Parquet file with the schema of input table ``table``."""
    fields = map(str.split, SCHEMAS[table].split(","))
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir, **rows):
    """Write every input table to ``data_dir``. Tables that are not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, rows.get(table, []))
    return str(data_dir)
