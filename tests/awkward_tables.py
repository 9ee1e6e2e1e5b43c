"""Small edge-case tables with ties, nulls, duplicates, unusual spellings and skewed keys.

Hot keys hold about a third of the rows. All texts, URLs, credentials and corrupt payloads are
synthetic test data.
"""

import gzip
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at, encode_index, compress_text

WORDS = (
    "cart card care core cores carts scart dart horse house mouse Mouse MOUSE "
    "мир МИР миры İstanbul ΟΔΟΣ οδος Straße 中文 中文字典 𐐀𐐁𐐂𐐃"
).split() + ["lo" * 30]
MISSPELLED = "carx xart hors hoouse мирыы 中文字书 𐐀𐐁𐐂𐐄".split() + [
    "lo" * 14 + "l" + "lo" * 15
]
EDGE_CASE_QUERIES = [
    None,
    *'| |???|～|😀|a\tb|two\nlines|"cart"|Cart  42|cart, 42'.split("|"),
]
EDGE_CASE_LINES = [
    None,
    "",
    "q",
    "q\t",
    "q\t\t",
    "\t",
    "\tu",
    "q\t\tx",
    " Q \t ",
    "q\tu\tz",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "123 ...",
    "cart cart cart cart",
    "cafés x_y don't\0",
    "horse",
]
HOSTS = [f"h{number}.test" for number in range(24)]
EDGE_CASE_URLS = [
    None,
    "",
    "#top",
    "file:///etc/x",
    "/path/x",
    "h1.test/a",
    "h1.test:8080/a",
    "HTTP://WWW.H1.TEST./a",
    "http://user:word@www.h1.test:80?a/b",
    "http://h2.test//a",
    "http://www.",
    "not a url\n",
]


def _generate_tables(rng: random.Random) -> dict[str, list[dict]]:
    def sample_or_default(choices: list, default, probability: float = 0.12):
        return rng.choice(choices) if rng.random() < probability else default

    def generate_url() -> str | None:
        path = rng.choice(["", "/", "/a", "/a#x", "/a/b?c", "/b"])
        return sample_or_default(
            EDGE_CASE_URLS,
            f"http://{sample_or_default(HOSTS[:1], rng.choice(HOSTS), 0.4)}{path}",
        )

    def generate_text() -> str | None:
        words = [
            sample_or_default(["the"], rng.choice(WORDS), 0.35)
            for _ in range(rng.randint(1, 25))
        ]
        return sample_or_default(
            EDGE_CASE_TEXTS, rng.choice([" ", ", ", "-"]).join(words)
        )

    phrases = [
        " ".join(rng.choices(WORDS + MISSPELLED, k=rng.randint(1, 3)))
        for _ in range(60)
    ]

    def generate_click() -> dict:
        received_at = at(
            rng.choice([0, 1, 2, 5, 6, 7, 8, 9, 16, 17]), minutes=30 * rng.randint(0, 9)
        )
        return {
            "query": sample_or_default(
                EDGE_CASE_QUERIES, sample_or_default(["cart"], rng.choice(phrases), 0.4)
            ),
            "url": generate_url(),
            "clicked_at": sample_or_default(
                [None, at(-400), at(90)], received_at, 0.05
            ),
            "received_at": received_at,
        }

    def generate_fetch(fetch_id: int) -> dict:
        invalid_payloads = [
            None,
            b"",
            b"junk",
            gzip.compress(b"cart"),
            compress_text("cut off")[:-3],
        ]
        return {
            "fetch_id": fetch_id,
            "doc_id": sample_or_default([7], rng.randint(-5, 330), 0.3),
            "url": generate_url(),
            "fetched_at": at(rng.randint(0, 9)),
            "received_at": at(rng.randint(0, 30)),
            "gone": rng.random() < 0.2,
            "payload": sample_or_default(
                invalid_payloads, compress_text(generate_text() or ""), 0.25
            ),
        }

    fetches = [generate_fetch(fetch_id) for fetch_id in range(-10, 110)]
    return {
        "search_clicks": [generate_click() for _ in range(1500)],
        "web_docs": [
            {
                "doc_id": doc_id,
                "url": generate_url(),
                "fetched_at": at(rng.randint(0, 8)),
                "text": generate_text(),
            }
            for doc_id in range(-5, 300)
        ]
        + [{"doc_id": 2**62, "url": None, "fetched_at": at(20), "text": None}],
        "documents": [
            {
                "doc_id": doc_id,
                "text": generate_text(),
                "lang": rng.choice(["en", "de", None]),
            }
            for doc_id in range(100)
        ]
        + [
            {"doc_id": 100, "text": "a b c", "lang": "flat"},
            {"doc_id": 101, "text": "a", "lang": ""},
        ],
        "page_fetches": fetches + rng.choices(fetches, k=30),
        "term_tallies": [
            {
                "batch_id": rng.randint(1, 3),
                "term": sample_or_default(
                    [None, "", " cart"], rng.choice(WORDS + MISSPELLED)
                ),
                "n_docs": rng.choice([None, -1, 0, 1, 2, 2, 2**40]),
            }
            for _ in range(120)
        ],
        "log_lines": [
            {
                "line_id": line_id,
                "line": line,
                "clicked_at": at(1),
                "received_at": at(1),
            }
            for line_id, line in list(enumerate(EDGE_CASE_LINES)) * 2
        ],
        "tracked_queries": [
            {"query_id": query_id, "query": query}
            for query_id, query in enumerate(
                [*EDGE_CASE_QUERIES, *phrases[:12], "the the", "cart cart", "THE"]
            )
        ],
        "host_labels": [
            {
                "host": host,
                "topic": rng.choice([*"xyz", None]),
                "held_out": rng.random() < 0.3,
            }
            for host in [*HOSTS[1:16], "unclicked.test"]
        ],
        "archive_files": [
            {
                "path": "a.idx",
                "landed_at": at(0),
                "content": encode_index(0, 108995, 2**32 - 1) + b"\1",
            },
            {
                "path": "b.idx",
                "landed_at": at(1),
                "content": encode_index(*rng.sample(range(9999), 700)),
            },
            {"path": "c.idx", "landed_at": at(2), "content": b"\1\2"},
            {"path": "d.idx", "landed_at": at(2), "content": b""},
            {"path": "a", "landed_at": at(3), "content": b"not an index"},
        ],
    }


def write(output_dir: Path, empty: bool = False) -> None:
    """Write each table as ``NAME.parquet``. If ``empty`` is true, write only the schema."""
    for name, records in _generate_tables(random.Random(5)).items():
        table = pa.Table.from_pylist(records)
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )
