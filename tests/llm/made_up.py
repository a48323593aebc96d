"""Test data for the corpus operators. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.made_up import create_arrow_table, create_df

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# Column names that collide with the operators' own columns, plus one that requires quoting.
CLASHING_NAMES = (
    *(
        "text_hash",
        "kept",
        "words",
        "lines",
        "n_words",
        "node",
        "tokens",
        "ids",
        "seed",
        "position",
        "row",
        "key",
    ),
    *(
        "count",
        "language",
        "host",
        "vote",
        "document",
        "record",
        "place",
        "range",
        "digest",
        "payload",
        "a.b",
    ),
)
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        " \t\r\n\v\f",
        "a",
        " a",
        "a ",
        "a  b   c\n\nd \n e\t\tf \t",
        "\0",
        "a\0 \0b",
    ),
    *(
        "It's I'LL we've 'd don't ' s",
        "1234567890 3.14 ²³ ٣",
        "ΟΔΟΣ Σ İstanbul ǅ ẞ K",
        "ﬁ ㎒ Ａｂ",
    ),
    *("café café ́a e ́", "漢字かな。한국어 한", "👩‍👩‍👧 🇩🇪 😀😀 \U0010ffff �"),
    *("a\xa0 b　 c   d\x85 e᠎ f​ g\x1c h\x1f\n \ni", "a \xa0b 　 \nc"),
    *(
        "<|endoftext|>",
        "a<|endoftext|>b <|endoftext|> c<|startoftext|><|endoftext|>'s",
        "<|ENDOFTEXT|> <|endof text|>",
    ),
    *(
        "</w> a</w>b",
        "a" * 3000,
        "ab" * 700 + "!?" * 500,
        "aaa aaaa aaaaa " * 3,
        "x " * 2000,
    ),
]


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words, nearly all of them distinct."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 12)))
        for _ in range(count)
    ]


def generate_fuzz_texts(count: int, seed: int) -> list[str]:
    """Generate short texts by concatenating random fragments of ``EDGE_CASE_TEXTS``."""
    rng = random.Random(seed)
    sources = [text[:80] for text in EDGE_CASE_TEXTS if text]

    def sample_fragment() -> str:
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([1, 2, 5, 30])]

    return [
        "".join(sample_fragment() for _ in range(rng.randrange(12)))
        for _ in range(count)
    ]


def documents(spark, texts):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions in operators."""
    return with_clashing_columns(
        create_df(spark, list(rows), "doc_id bigint, text string")
    )


def with_clashing_columns(df):
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra")))


def write_corpus(output_dir: Path, **tables) -> str:
    """Write the corpus tables as Parquet; omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
