"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tripmart.session import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string"
# The names that the operators use for their own columns.
CONFLICTING_COLUMNS = (
    "row doc checksum spans bucket size number place words lines found hits digest node chunk id "
    "vector tree block lot weight score shard host path n_words n_removed group_id taken"
).split()
SYLLABLES = "ka lo mi nu pe ra si tö vé zu".split()


def random_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words of one to four syllables."""
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy in which each edit replaces a random word with zero, one or two new words."""
    words = list(words)
    for _ in range(n_edits):
        i = rng.randrange(len(words) or 1)
        words[i : i + 1] = [
            f"x{rng.getrandbits(30)}" for _ in range(rng.choice([0, 1, 1, 2]))
        ]
    return words


def generate_overlapping_documents(
    seed: int, n_docs: int, n_words: int
) -> list[tuple[int, str]]:
    """Generate documents with unordered IDs from random words and slices of shared passages."""
    rng = random.Random(seed)
    passages = [random_words(rng, 3 * n_words) for _ in range(4)] + [
        ["la"] * n_words,
        ["a", "b\0"] * n_words,
    ]
    docs = []
    for doc_id in rng.sample(range(-n_docs, n_docs), n_docs):
        words = []
        for passage in rng.choices(passages, k=rng.randint(0, 4)):
            start = rng.randrange(len(passage))
            words += (
                random_words(rng, rng.randint(0, n_words))
                + passage[start : start + 2 * n_words]
            )
        docs.append(
            (doc_id, "".join(word + rng.choice(" " * 60 + "\n\t") for word in words))
        )
    return docs


def documents(spark, rows, schema: str = DOCUMENT_SCHEMA):
    """Create a DataFrame with the rows spread over several partitions."""
    return create_local_df(spark, rows, schema).repartition(3)


def with_conflicting_columns(df):
    """Add columns with conflicting or dotted names, each set to its own name, and a map column."""
    names = [name for name in [*CONFLICTING_COLUMNS, "a.b"] if name not in df.columns]
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in names), "map(1, 2) AS pairs"
    )


def assert_columns_preserved(row, output_columns: set[str]) -> None:
    """Assert that ``with_conflicting_columns`` values are unchanged, except in output columns."""
    assert len(row.__fields__) == len(set(row.__fields__))
    assert all(
        row[name] == name for name in {*CONFLICTING_COLUMNS, "a.b"} - output_columns
    )


def write_data_dir(folder: Path, empty: bool = False) -> str:
    """Write Parquet tables with nulls and empty, long and duplicate texts; no rows if ``empty``."""
    rng = random.Random(5)
    item_words = random_words(rng, 30)
    texts = [text for _, text in generate_overlapping_documents(1, 40, 40)]
    texts += [
        None,
        "",
        " \n",
        "?!",
        texts[3],
        " ".join(random_words(rng, 30_000) + item_words[5:20]),
        "Ka-LO!",
    ]
    ids = list(range(len(texts)))
    urls = [
        None,
        "",
        "example.org/es/",
        "http://A.Example.ORG/es/x?y#z",
        "ftp://org",
        "://org/",
    ]
    urls += [
        "http://example.org/en/12",
        "http://notexample.org/es/",
        "http://a.com/de/?/fr/",
    ]
    vectors = [[rng.choice([-0.5, 0.01, 0.5]) for _ in range(3)] for _ in range(60)]
    vectors += [
        None,
        [1.0, None, 1.0],
        [float("nan"), 1.0, 1.0],
        [float("inf"), 1.0, 1.0],
    ]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": [rng.choice(["xx", None]) for _ in ids],
            "source": [rng.choice(["a", "B", "é", None]) for _ in ids],
            "n_chars": [text and len(text) or 0 for text in texts],
        },
        "benchmark": {
            "item_id": [2, 10, 3, 4],
            "text": [" ".join(item_words), "ka lo", None, "..."],
        },
        "labels": {"doc_id": [0, 1, 1, None, 999], "toxic": [0, 0, None, 1, 1]},
        "pages": {"page_id": list(range(len(urls))), "url": urls},
        "embeddings": {"vec_id": list(range(len(vectors))), "embedding": vectors},
    }
    for name, columns in tables.items():
        pq.write_table(
            pa.table(columns)[: 0 if empty else None], folder / f"{name}.parquet"
        )
    return str(folder)
