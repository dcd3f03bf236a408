"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Extra input columns whose names collide with the operators' intermediate or output columns, or need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "doc",
        "variant",
        "original",
        "row",
        "node",
        "range",
        "group",
        "start",
        "count",
        "first",
        "a.b",
        "two words",
    ),
    *(
        "score",
        "lines",
        "spans",
        "N_WORDS",
        "n_removed",
        "kept",
        "shard",
        "token_ids",
        "item_ids",
        "component_id",
    ),
)


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Create a documents DataFrame with every conflicting column set to the literal `extra`."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string()).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    )


def table(
    spark: SparkSession, rows: Sequence[tuple], **types: pa.DataType
) -> DataFrame:
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(types.items())
    }
    return spark.createDataFrame(pa.table(columns))


def collect_checked_rows(df: DataFrame, *added_columns: str) -> list[Row]:
    """Collect an operator's output, asserting that it added exactly `added_columns` and preserved all others."""
    passthrough_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name.lower() not in added_columns
    ]
    assert sorted(df.columns) == sorted(
        {"doc_id", "text", *added_columns, *passthrough_columns}
    )
    rows = df.collect()
    assert all(row[name] == "extra" for row in rows for name in passthrough_columns)
    return rows


def assert_same_records(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = Counter(actual)
    expected = Counter(expected)
    differences = actual - expected, expected - actual
    assert [
        [[str(value)[:60] for value in row] for row in diff] for diff in differences
    ] == [[], []]


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "ka lo mi ren sut ba ne ti or ul",
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Build edge cases: null ids, null/blank/unusual/very long texts, a duplicate row, and one id with two texts."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 80)
    null_id_text = generate_text(rng, 80)
    texts = [
        None,
        "",
        " \n\t\r\x0b\x0c ",
        "x",
        "ÀÉ İß 日本語 \U0001f600 a b c \x00 <|endoftext|> 12",
        "!?",
    ]
    unique_id_rows = list(enumerate([*texts, generate_text(rng, 60_000)], first_id + 2))
    duplicate_id_rows = [
        (first_id, duplicate_text),
        (first_id, duplicate_text),
        (first_id + 1, generate_text(rng, 70)),
        (first_id + 1, generate_text(rng, 70)),
    ]
    return [
        *unique_id_rows,
        *duplicate_id_rows,
        (None, null_id_text),
        (None, null_id_text.upper()),
        (None, duplicate_text),
        (None, None),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def positions_to_spans(positions: Iterable[int]) -> tuple[tuple[int, int], ...]:
    """Merge consecutive positions into maximal half-open ranges."""
    positions = set(positions)
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return tuple(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def generate_overlapping_documents(
    rng: random.Random,
    num_docs: int,
    vocabulary: Sequence[str],
    max_segment_length: int,
    separator: str,
) -> list[Document]:
    """Generate documents that mix segments copied from earlier documents with random and repetitive segments."""
    token_lists = [rng.choices(vocabulary, k=max_segment_length)]
    while len(token_lists) < num_docs:
        tokens: list[str] = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(token_lists)
            length = rng.randint(1, max_segment_length)
            start = rng.randrange(len(source))
            repetitive_segment = (
                rng.choices(vocabulary, k=rng.randint(1, 3)) * length
            )[:length]
            tokens += rng.choices(
                [
                    source[start : start + length],
                    rng.choices(vocabulary, k=length),
                    repetitive_segment,
                ],
                [5, 2, 1],
            )[0]
        token_lists.append(tokens)
    return list(
        zip(
            rng.sample(range(-5, 10 * num_docs), num_docs),
            (separator.join(tokens) for tokens in token_lists),
        )
    )
