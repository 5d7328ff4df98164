"""Small test corpora and pure Python reference implementations of the operators.

All texts here are synthetic.
"""

import random
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for temporary columns, plus names that need quoting.
CONFLICTING_COLUMNS = (
    "row document id node root hub digest line lines dropped words count pos col size rate seed members results "
    "ruled lot _lane a.b"
).split() + ["with space"]

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "\n\n", "one", "é 😀 \x00 \u00a0 한글"]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_text(seed: object, num_words: int) -> str:
    """Generate a text of random words that are unlikely to repeat."""
    rng = random.Random(str(seed))
    letters = (
        rng.choices(string.ascii_lowercase, k=rng.randint(4, 11))
        for _ in range(num_words)
    )
    return " ".join(map("".join, letters))


def edited(text: str, num_edits: int, rng: random.Random) -> str:
    """Apply ``num_edits`` random word substitutions, deletions or insertions to the text."""
    tokens = text.split(" ")
    for position in sorted(rng.sample(range(len(tokens)), num_edits), reverse=True):
        new_word = generate_random_text(rng.random(), 1)
        tokens[position : position + 1] = rng.choice(
            [[new_word], [], [new_word, tokens[position]]]
        )
    return " ".join(tokens)


def create_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from the rows, with at most three partitions."""
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in ``CONFLICTING_COLUMNS``, with the name as its value."""
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def conflicting_columns_preserved(rows: Sequence[dict]) -> bool:
    """Check that ``rows`` is non-empty and the columns from :func:`add_conflicting_columns` are unchanged."""
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def table(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def compute_edit_distances(
    pattern: Sequence, text: Sequence, anywhere: bool = False
) -> list[int]:
    """Return the edit distance to each prefix of the text or, with ``anywhere``, to the best substring ending there."""
    previous_row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_symbol in enumerate(pattern, 1):
        row = [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    previous_row[j] + (pattern_symbol != text_symbol),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        previous_row = row
    return previous_row


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    """Return the distinct word shingles. A non-empty text with fewer than ``shingle_size`` words is one shingle."""
    tokens = words((text or "").translate(_ASCII_LOWER))
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def find_connected_components(
    texts: dict[int, str | None], shingle_size: int, threshold_percent: int
) -> dict[int, int]:
    """Map each document to the lowest ID in its connected component, using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: set(map(hash, get_shingles(text, shingle_size)))
        for doc_id, text in texts.items()
    }
    component_ids = {}
    for root_id in sorted(shingle_sets):
        stack = [] if root_id in component_ids else [root_id]
        component_ids.setdefault(root_id, root_id)
        while stack:
            shingles = shingle_sets[stack.pop()]
            for other_id, other_shingles in shingle_sets.items():
                min_size, max_size = sorted((len(shingles), len(other_shingles)))
                if (
                    shingles
                    and other_id not in component_ids
                    and 100 * min_size >= threshold_percent * max_size
                ):
                    overlap = len(shingles & other_shingles)
                    if 100 * overlap >= threshold_percent * (
                        len(shingles) + len(other_shingles) - overlap
                    ):
                        component_ids[other_id] = root_id
                        stack.append(other_id)
    return component_ids


@contextmanager
def without_python(spark: SparkSession) -> Iterator[None]:
    """Fail if a DataFrame written or collected in the block needs Python on the executors or uses a cross join."""
    df_class, plans = type(spark.range(0)), []
    write, to_arrow = df_class.write, df_class.toArrow

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df

    df_class.write, df_class.toArrow = property(
        lambda df: write.fget(record_plan(df))
    ), lambda df: to_arrow(record_plan(df))
    try:
        yield
    finally:
        df_class.write, df_class.toArrow = write, to_arrow
    assert plans
    assert not [
        plan
        for plan in plans
        if re.search("EvalPython|InArrow|InPandas|Join Cross", plan)
    ]
