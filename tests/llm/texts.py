"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu an en in on un".split()
)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: object, num_words: int) -> str:
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: object = 0) -> str:
    """Replace ``num_replacements`` randomly chosen words with new ones."""
    rng = random.Random(str(seed))
    words = split_words(text)
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, special characters, long text and duplicate rows/IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f"),
        (None, None),
        (None, random_text("no id", 60)),
        (None, random_text("no id either", 60)),
        (903, "one"),
        (904, "  naïve café   漢字 \U0001f600\x00end\x85 \n"),
        (905, random_text("long", 30_000)),
        (906, "w" * 5000),
        (907, random_text("twice", 70)),
        (907, random_text("twice", 70)),
        (908, random_text("first", 55)),
        (908, random_text("second", 55)),
        (-(2**63), random_text("least", 40)),
        (2**63 - 1, random_text("greatest", 40)),
    ]


def create_df(spark, rows, schema: str = "doc_id long, text string", parts: int = 3):
    """Create a DataFrame from ``rows`` with ``parts`` partitions."""
    return spark.createDataFrame(list(rows), schema).repartition(parts)


def read_parquet_rows(corpus_dir: str, table: str = "documents") -> list[dict]:
    """Read all rows of a Parquet table."""
    return pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()


def write_corpus(corpus_dir, documents=(), labels=(), pages=()) -> str:
    """Write the input tables: documents (id, text, source), labels (id, toxic), pages (id, url)."""
    long_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
            [
                (doc_id, text, "en", source, text and len(text) or None)
                for doc_id, text, source in documents
            ],
        ),
        "labels": ({"doc_id": long_type, "toxic": pa.int32()}, labels),
        "pages": ({"page_id": long_type, "url": string_type}, pages),
    }
    for name, (fields, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in rows], pa.schema(fields)
        )
        pq.write_table(table, f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)
