"""Test source mixing against iterative reallocation and check that its three outputs agree."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split
from wicketflow.llm.mixing import mix_sources, named_weights, permute_index
from wicketflow.llm.queries import source_mix

pytestmark = pytest.mark.usefixtures("without_python_tasks")

_SCHEMA = "doc_id long, text string, source string"


def _numbered_words(doc_id: int, num_words: int) -> str:
    return "\n ".join(f"{doc_id}:{pos}" for pos in range(num_words))


def _expected_source_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            s: 3.0 * sizes[s]
            for s, weight in uncapped_weights.items()
            if scale * weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped |= newly_capped


def test_mixing_meets_source_targets_and_is_deterministic(session, tmp_path):
    lengths = {
        "": 700,
        "B": 40,
        "a": 0,
        "null": 300,
        "é": 1,
        "\N{CRICKET BAT AND BALL}": 900,
        None: 800,
    }
    sources = list(lengths) * 20
    rows = [
        (n, _numbered_words(n, lengths[source]), source)
        for n, source in enumerate(sources)
    ]
    rows += [(*row, "B" if row[0] != 9007 else "") for row in EDGE_CASE_ROWS]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split(text))
    targets = _expected_source_targets(
        sizes, {source: rank % 3 + 1 for rank, source in enumerate(lengths)}
    )

    results = []
    for name, input_rows in (("first", rows), ("again", reversed(rows))):
        documents(session, input_rows, _SCHEMA).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        results.append(source_mix(session, tmp_path / name).collect())
    assert_same_rows(*results)
    expected = [
        (n, len(split(text)), sizes[source], targets[source])
        for n, text, source in rows
    ]
    assert_same_rows([row[:4] for row in results[0]], expected)
    assert all(0 <= row.taken <= 3 * row.size for row in results[0])
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in results[0] if row.source == source) - target)
            <= 0.5
        )


def test_blocks_excerpts_and_usage_are_consistent(session):
    sources = ["large"] * 60 + ["small"] * 10 + ["unwanted"] * 5
    rows = [
        (n, _numbered_words(n, n % 7 * 30), source) for n, source in enumerate(sources)
    ]
    weights = named_weights({"large": 1, "small": 1})
    mixture = mix_sources(
        documents(session, rows, _SCHEMA),
        weights,
        total_words=4000,
        block_words=16,
        shard_blocks=50,
    )
    blocks = mixture.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.words)
    excerpts = mixture.excerpts().collect()
    assert word_counts == Counter(word for row in excerpts for word in split(row.text))
    words_per_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert words_per_doc == Counter(
        {row.doc_id: row.taken for row in mixture.usage().collect()}
    )

    assert word_counts.total() == 4000 and {row.source for row in excerpts} == {
        "large",
        "small",
    }
    assert sorted(50 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.words) != 16 for block in blocks) <= 4
    small_source_counts = Counter(
        block.shard for block in blocks if block.source == "small"
    )
    assert all(15 <= small_source_counts[shard] <= 35 for shard in range(5))


@pytest.mark.parametrize("size", [1, 2, 1000])
def test_permute_index_is_bijective_and_varies_by_key(session, size):
    permuted_cols = [permute_index(col("id"), lit(size), lit(key)) for key in (1, 2)]
    first, second = zip(*session.range(size).select(*permuted_cols).collect())
    assert sorted(first) == sorted(second) == list(range(size))
    assert sum(a == b for a, b in zip(first, second)) < 10
