"""Helpers for building small corpora with edge-case rows. All texts are synthetic test data."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka ri mo tu ne sa li ko".split(),
    "bb": "sch ung ber ei pf zu ä tz".split(),
    "cc": "ве ро ни ст ая ко ль же".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng.randrange(10**6), 1)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long texts, ties and duplicates."""
    footer = "All of this is a FOOTER line"
    page = generate_text(1, 120)
    return [
        (1, f"{page}\n{footer}", "aa", "news"),
        (2, f"{page}\n{footer}", "aa", "blog"),
        (3, f"{page}  \n\t{footer} ", "aa", None),
        (
            4,
            f"{apply_random_edits(page, 1, 1)}\n{footer.upper()}\r\n\n{footer}",
            None,
            "news",
        ),
        (5, None, "aa", "news"),
        (6, "", "bb", "blog"),
        (7, " \t\x0b\x0c\r\n", "bb", "empty"),
        (8, "12345 ### 678", "bb", None),
        (
            9,
            "\n".join(generate_text(n, 900, "bb") for n in range(40)) + f"\n{page}",
            "bb",
            "books",
        ),
        (10, "a" * 3000 + " ab" * 700, "aa", "blog"),
        (11, "İ\xa0ẞ 𐐀 \0 e\u0301 \u2028 😀😀😀😀😀😀😀😀😀😀", "cc", "～"),
        (12, generate_text(2, 80, "cc"), "cc", "😀"),
        (12, generate_text(2, 80, "cc"), "cc", "😀"),
        (12, f"{generate_text(3, 80, 'cc')}\n{footer}", "cc", "news"),
        (None, f"{generate_text(4, 70, 'bb')}\n{footer}", "bb", "news"),
        (None, generate_text(5, 70), "aa", None),
        (None, None, None, None),
        (-(2**63), generate_text(6, 4), "aa", "blog"),
        (2**63 - 1, generate_text(6, 4).upper(), "aa", "blog"),
        (13, generate_text(5, 70), "aa", "blog"),
    ]


def make_docs_df(spark, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame, padding missing trailing columns with nulls."""
    return spark.createDataFrame([(*row, None, None)[:4] for row in rows], SCHEMA)


def make_docs_df_from_texts(spark, texts: list[str]) -> DataFrame:
    return make_docs_df(spark, list(enumerate(texts)))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and temporary columns.

    Each added column contains its own name as a literal.
    """
    names = """
        text_key hash pos col count size row rows rank key line lines data start copies weight
        target origin content first place run set block word ids lot people kind value kept keep
        keep_id n_lines n_words score rejected spans component_id n_replaced _lane _range a.b a`b
    """
    return docs_df.select("*", *(F.lit(name).alias(name) for name in names.split()))
