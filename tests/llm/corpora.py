"""Small synthetic corpora for the tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matchframe.sources.tables import small_table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row document salt key hash word line lines number count size label score term position chunk "
    "words vector statistics holder shingles ids blocks turns n_dropped keep_id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "...",
    "12 34",
    "one",
    "ONE",
    "Äpfel und Birnen",
    "äpfel und birnen",
    "nul\x00byte\xa0and\u2028separators\x85",
    "😀 🇩🇪 e\u0301 漢字かな",
    "x" * 5000,
]


def random_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate lines of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(n_words)
    ]
    lines = [
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    ]
    return ".\n".join(lines) + "."


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


BENCHMARK = [
    (1, random_text(900, 30)),
    (10, random_text(900, 30).upper()),
    (2, random_text(901, 13)),
    (2, random_text(901, 13)),
    (3, "Äpfel und"),
    (4, "one"),
    (5, "?!"),
    (6, None),
    (None, random_text(902, 14)),
    (7, "echo " * 20),
]


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with exact and near duplicates, repeated lines, benchmark overlap, and edge-case texts and IDs."""
    boilerplate = "This notice is long enough to count as a repeated line"
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(0, 30_000),
        replace_words(random_text(0, 30_000), 0, 40),
    ]
    texts += [
        random_text(1, 80),
        random_text(1, 80),
        f" {random_text(1, 80)}\n",
        random_text(1, 80).replace(" ", "\t"),
    ]
    texts += [replace_words(random_text(2, 100), seed, seed % 7) for seed in range(40)]
    variants = [
        f"{' ' * n}{boilerplate.upper() if n % 2 else boilerplate}\r" for n in range(7)
    ]
    texts += [f"{random_text(10 + n, 40)}\n{line}" for n, line in enumerate(variants)]
    texts += [
        f"{boilerplate}\nshort\n{boilerplate}",
        *[f"É{boilerplate}\n{n}" for n in range(4)],
        f"é{boilerplate}",
    ]
    texts += [
        f"{random_text(20 + n, 200 * n)} {random_text(900, 30)}" for n in range(5)
    ]
    texts += [
        random_text(901, 12),
        random_text(901, 13),
        random_text(902, 14),
        "echo " * 40,
    ]
    texts += [replace_words(random_text(900, 30), 1, 1)]
    duplicate_id_rows = [
        (3, texts[3]),
        (28, texts[28]),
        (28, random_text(2, 100)),
        (72, texts[72]),
    ]
    return [
        *enumerate(texts),
        *duplicate_id_rows,
        (None, random_text(1, 80)),
        (None, boilerplate),
        (None, None),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition (``doc_id``, ``text``) DataFrame with extra columns that have conflicting names."""
    return with_conflicting_columns(
        small_table(spark, "doc_id long, text string", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' internal columns."""
    extra_columns = [
        name
        for name in (*CONFLICTING_COLUMN_NAMES, "odd.name")
        if name not in df.columns
    ]
    return df.withColumns({name: lit("extra") for name in extra_columns})


def write_corpus(data_dir: Path, rows: list[tuple], benchmark: list[tuple]) -> str:
    """Write the corpus as Parquet tables. Languages, labels and pages are generated from ``rows`` and include nulls."""

    def write(table_name: str, **columns: tuple[list, pa.DataType]) -> None:
        table = pa.table(
            {
                column: pa.array(*values_and_type)
                for column, values_and_type in columns.items()
            }
        )
        for extra_column in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(
                extra_column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, data_dir / f"{table_name}.parquet")

    def cycle(*values: object) -> list:
        return [values[i % len(values)] for i in range(len(rows))]

    ids = ([row[0] for row in rows], pa.int64())
    texts = ([row[1] for row in rows], pa.string())
    write(
        "documents",
        doc_id=ids,
        text=texts,
        lang=(cycle("en", "en", None), pa.string()),
        source=(cycle("web", None), pa.string()),
        n_chars=([text and len(text) or 0 for text in texts[0]], pa.int64()),
    )
    labels = cycle(1, 0, None, 0, 7), pa.int32()
    write("labels", doc_id=ids, quality=labels, toxic=labels)
    write(
        "pages",
        page_id=ids,
        url=(cycle("https://example.com/", None), pa.string()),
        html=texts,
    )
    write(
        "benchmark",
        item_id=([item[0] for item in benchmark], pa.int64()),
        text=([item[1] for item in benchmark], pa.string()),
    )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from the data directory without using Spark."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
