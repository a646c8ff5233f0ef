"""Small corpora of edge-case rows. All texts, including the malformed ones, are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from skytypes.frames import create_local_dataframe
from tests.comparing import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba be bi do du fa fe ga ki la lo ma mi na no pa pe ra ri sa so ta tu va é ñu".split()
# Made-up placeholders for abusive words.
TOXIC_WORDS = ["grumblewort", "grumblesnout", "snarkface", "dweezil", "klonkhead"]
LABEL_TYPES = dict(doc_id="int64", toxic="int32")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  TWO\tthree\r\nfour",
    "it's we've I'll 'S don't  1234567 3.14 \n\n  trailing   ",
    "naïve ÉCOLE İstanbul ΟΔΟΣ K é ́x 日本語のテキスト 🙂🙂  nbsp line\x85next\x1cfs",
    "nul\x00inside <|endoftext|> #*$%&|<> ---===---",
    "x" * 300 + " " + "ab" * 200 + " " + "=" * 150 + "\n" * 70,
]


def make_prose(seed: int, num_words: int, line_words: int = 12) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]) for i in range(0, num_words, line_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with randomly chosen words replaced by placeholders or deleted."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "zig", "zag"])
    return " ".join(words)


def make_toxic_text(seed: int, num_words: int = 120) -> str:
    rng = random.Random(seed)
    words = make_prose(seed, num_words).split(" ")
    for toxic_word in rng.sample(TOXIC_WORDS, 2):
        words.insert(rng.randrange(len(words)), toxic_word)
    return " ".join(words)


def make_labelled_texts(count: int = 240) -> list[str]:
    """Generate ``count`` texts, of which every fifth is toxic."""
    return [
        make_prose(seed, 120) if seed % 5 else make_toxic_text(seed)
        for seed in range(count)
    ]


def make_texts_df(spark, rows, extra_columns=()):
    """Create a three-partition (doc_id, text) DataFrame, with extra columns for collision tests."""
    df = create_local_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def write_table(
    data_dir: Path, name: str, column_types: dict[str, pa.DataType | str], rows
) -> str:
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_documents(data_dir: Path, texts, sources=("a",)) -> str:
    """Write the texts as the ``documents`` table, with IDs from 0 and round-robin sources."""
    column_types = dict(
        doc_id="int64", text="string", lang="string", source="string", n_chars="int64"
    )
    rows = [
        (i, t, "xx", sources[i % len(sources)], len(t or ""))
        for i, t in enumerate(texts)
    ]
    return write_table(data_dir, "documents", column_types, rows)


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def assert_matches_sql(df, data_dir: str, table: str, query: str) -> None:
    """Assert that ``df`` matches the query result. The query may omit trailing columns."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.execute(query)
    columns = [column[0] for column in expected.description]
    assert df.columns[: len(columns)] == columns
    assert_same_rows(df.select(columns).collect(), expected.fetchall())
