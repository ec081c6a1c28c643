"""Synthetic test documents and reference implementations of shared operator logic."""

import re
from collections.abc import Callable, Iterable, Sequence
from importlib.resources import files
from itertools import combinations
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er in os ul".split()
_SHORT_WORDS = "the of and to a in is it".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_id node check group label key size draw words lines prints block shard rank weight"
    " end score kept held_out quality votes n_words content grade toxic taken target rest"
).split()


def generate_text(seed: object, num_words: int = 80, line_words: int = 40) -> str:
    """Generate sentences of synthetic words with a line break every ``line_words`` words."""
    rng, parts = Random(str(seed)), []
    for pos in range(1, num_words + 1):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        parts.append(
            rng.choice(_SHORT_WORDS) if rng.random() < 0.35 else synthetic_word
        )
        parts.append(".\n" if pos % line_words == 0 else ". " if pos % 10 == 0 else " ")
    return "".join(parts).rstrip()


LONG_TEXT = generate_text("long", 60_000, line_words=20_000)

# (doc_id, text) rows covering null, empty, blank and very long text, null and duplicate IDs, and
# duplicate rows.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "One"),
    (9005, "oNE\n"),
    (9006, "\N{NO-BREAK SPACE}Ünï\x1cçødé \N{CRICKET BAT AND BALL} 123 \0"),
    (9007, LONG_TEXT),
    (9008, generate_text("repeated row")),
    (9008, generate_text("repeated row")),
    (9008, generate_text("repeated id")),
    (None, generate_text("no id")),
    (None, None),
    (-(2**63), "123 !!!"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame with few partitions and extra columns that clash with operator columns."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    rows = list(rows)
    data = pa.table(dict(zip(column_names, map(list, zip(*rows))))) if rows else []
    df = spark.createDataFrame(data, schema).coalesce(3)
    return df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS if name not in column_names}
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def brute_force_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return the connected component of each node by checking every pair of nodes."""
    components = [{node} for node in range(num_nodes)]
    for a, b in combinations(range(num_nodes), 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def min_id(ids: Sequence[int | None], component: set[int]) -> int | None:
    return min((ids[node] for node in component if ids[node] is not None), default=None)


def read_sql(name: str) -> str:
    return files("wicketflow.llm").joinpath("sql", f"{name}.sql").read_text("utf-8")
