"""Test document and line near-deduplication against brute-force pairwise comparison."""

from functools import partial
from inspect import signature
from itertools import count
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, xxhash64

from tests.comparison import assert_meets_specification, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    brute_force_components,
    documents,
    min_id,
    lower_ascii,
    generate_text,
    split,
)
from wicketflow.llm import banding, line_dedup, near_duplicates, verification
from wicketflow.llm.banding import Banding
from wicketflow.llm.columns import has_word
from wicketflow.llm.line_dedup import drop_repeated_lines, line_signatures
from wicketflow.llm.near_duplicates import (
    circulant_signature,
    find_near_duplicates,
    word_shingles,
)
from wicketflow.llm.queries import near_duplicate_documents
from wicketflow.llm.tiles import compare_in_tiles, deal_into_blocks
from wicketflow.llm.union_find import union_find
from wicketflow.llm.verification import Jaccard, find_near_duplicate_groups
from wicketflow.runtime import materialize


def _apply_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split(" ")
    for index in Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"x{seed}"
    return " ".join(words)


def _meets_jaccard_threshold(sets: list[set], percent: int, a: int, b: int) -> bool:
    overlap = len(sets[a] & sets[b])
    return overlap > 0 and 100 * overlap >= percent * (
        len(sets[a]) + len(sets[b]) - overlap
    )


def test_document_clusters_match_brute_force(session, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK_BYTES", 8192)
    chain = [generate_text("chain", 100)]
    for step in range(12):
        chain.append(_apply_edits(chain[-1], 2, step))
    variants = [
        _apply_edits(generate_text("hot", 100), seed % 5, seed) for seed in range(90)
    ]
    words = [f"w{i}" for i in range(22)]
    at_threshold = [" ".join(words), " ".join(words[:19]), " ".join(words[4:])]
    texts = [
        *chain,
        *variants,
        *at_threshold,
        chain[0].upper(),
        "É a b",
        "é a b",
        "a b",
        "a b a b",
    ]
    rows = [*zip(range(500, 0, -1), texts), (None, chain[3]), *EDGE_CASE_ROWS]

    ids = [row[0] for row in rows]
    tokenized = [split(lower_ascii(text)) for _, text in rows]
    sets = [
        {tuple(w[i : i + 3]) for i in range(max(len(w) - 2, bool(w)))}
        for w in tokenized
    ]
    min_ids = [
        min_id(ids, group)
        for group in brute_force_components(
            len(rows), partial(_meets_jaccard_threshold, sets, 85)
        )
    ]
    expected = [
        (i, len(s), c, i is not None and i == c) for i, s, c in zip(ids, sets, min_ids)
    ]
    assert_same_rows(find_near_duplicates(documents(session, rows), 3, 0.85), expected)


def test_query_matches_sql_specification(session, tables):
    result_df = near_duplicate_documents(session, tables)
    assert_meets_specification(
        result_df.dtypes, result_df, near_duplicate_documents, tables
    )


def test_line_dedup_matches_brute_force(session):
    rng = Random(0)
    common_lines = [generate_text(f"line {i}", 25) for i in range(6)]

    def generate_line(seed: int) -> str:
        line = _apply_edits(rng.choice(common_lines), rng.choice([0, 0, 1, 1, 9]), seed)
        return rng.choice(
            [line, line, f"  {line.upper()}\r", "", " ", "ok", generate_text(seed, 12)]
        )

    rows = [
        (n % 37, "\n".join(generate_line(9 * n + i) for i in range(5)))
        for n in range(40)
    ]
    rows = [*dict(rows).items(), *EDGE_CASE_ROWS]
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    doc_lines = [(text or "").split("\n") for _, text in rows]
    positions = [
        (d, n)
        for d, lines in enumerate(doc_lines)
        for n, line in enumerate(lines)
        if split(line)
    ]
    normalised = [doc_lines[d][n].lower().strip() for d, n in positions]
    sets = [
        {line[i : i + 5] for i in range(max(len(line) - 4, 1))} for line in normalised
    ]
    groups = brute_force_components(
        len(positions), partial(_meets_jaccard_threshold, sets, 80)
    )
    removed = {
        position for node, position in enumerate(positions) if node != min(groups[node])
    }

    expected = []
    for d, (doc_id, text) in enumerate(rows):
        deduped = "\n".join(
            line for n, line in enumerate(doc_lines[d]) if (d, n) not in removed
        )
        counts = [sum(doc == d for doc, _ in lines) for lines in (positions, removed)]
        expected.append((doc_id, None if text is None else deduped, "clash", *counts))
    result_df = drop_repeated_lines(documents(session, reversed(rows)))
    assert_same_rows(
        result_df.select("doc_id", "text", "lines", "n_lines", "n_removed"), expected
    )
    assert len(removed) > 50


def test_hot_bucket_is_pruned_without_losing_duplicates(session, monkeypatch):
    texts = {node: f"a b c d e f g h {node} -{node} +{node}" for node in range(5, 300)}
    texts |= {1: "a b c d q", 2: "a b c d", 3: "u v w x y", 4: "u v w x y z"}
    rows = [(node, 0, text) for node, text in texts.items()]
    texts_df = session.createDataFrame(rows, "node long, check long, text string")
    bucket_df = texts_df.select(lit(-1).cast("long").alias("bucket"), "node")
    member_counts = []

    def record_member_count(members, block_weight):
        member_counts.append(members.count())
        return deal_into_blocks(members, block_weight)

    monkeypatch.setattr(verification, "deal_into_blocks", record_member_count)
    groups_df = find_near_duplicate_groups(
        texts_df, bucket_df, Jaccard(partial(word_shingles, size=1), 0.8, 512)
    )
    members_df = (
        groups_df.groupBy("group").agg(sort_array(collect_list("node"))).drop("group")
    )
    assert_same_rows(members_df, [([1, 2],), ([3, 4],)])
    assert member_counts == [len(texts), 4]


def test_pairs_with_open_member_are_compared_once_in_bounded_tiles(session):
    def generate_pairs(left, right):
        assert len(left) + len(right or ()) < 30
        pairs = ((a, b) for (a,) in left for (b,) in right or left if right or a < b)
        return map(sorted, pairs)

    members_df = session.range(60).selectExpr(
        "0L AS group", "id AS node", "1 AS weight", "id < 20 AS is_open"
    )
    # Materialize first, or Spark constant-folds the group column and loses the join key.
    members_df = materialize(members_df)
    pairs_df = compare_in_tiles(
        deal_into_blocks(members_df, 6), ["node"], generate_pairs, ("a", "b")
    )
    assert_same_rows(pairs_df, [(a, b) for a in range(20) for b in range(a + 1, 60)])


def test_union_find_merges_components_across_tasks(session):
    chain = [(n, n + 1) for n in range(300)]
    star = [(2**63 - 1, -n) for n in range(1, 200)]
    edges = Random(0).sample([*chain, *star, (900, 901), (901, 900), (950, 950)], 502)
    components_df = union_find(
        session.createDataFrame(edges, "a long, b long"), links_per_task=64
    )
    groups_df = (
        components_df.groupBy("group").agg(F.count("*"), F.min("node")).drop("group")
    )
    assert_same_rows(groups_df, [(301, 0), (200, -199), (2, 900)])


def test_hot_bucket_sends_only_two_entries_to_primary_shard():
    primary, overflow = banding._partition_entries(
        np.arange(1000), np.full((1000, 1), 64), shards=7
    )
    assert [
        len(batch["entries"][0].as_py()) // 16 for batch in (primary, overflow)
    ] == [2, 1000]


@pytest.mark.parametrize(("last", "shared"), [(192, []), (-64, [0, 2])])
def test_shard_keeps_only_nodes_that_share_a_bucket(last, shared):
    batches = banding._partition_entries(
        np.arange(3), np.array([[-64], [128], [last]]), shards=1
    )
    assert (
        sorted(banding._find_shared_entries(pa.Table.from_batches(batches))["node"])
        == shared
    )


def test_identical_buckets_are_deduplicated_and_hot_buckets_keep_all_members(session):
    # The primary shard of buckets 128 and 129 sees only two nodes of each, possibly the same two.
    batches = [
        {0: [64, 65]},
        {1: [64, 65]},
        {6: [320, 321]},
        {7: [320, 321]},
        {8: [384, 321]},
    ]
    batches.append({2: [128, 129], 3: [128, 129], 4: [128, 193], 5: [256, 129]})
    partitions = [
        (np.array(list(batch)), np.array(list(batch.values()))) for batch in batches
    ]

    def assign_buckets(record_batches):
        return (
            partitions[i] for batch in record_batches for i in batch["id"].to_pylist()
        )

    shared_df = banding.find_shared_buckets(
        session.range(6, numPartitions=6), assign_buckets, 18
    )
    members_df = (
        shared_df.groupBy("bucket").agg(sort_array(collect_list("node"))).drop("bucket")
    )
    assert_same_rows(
        members_df, [([0, 1],), ([2, 3, 4],), ([2, 3, 5],), ([6, 7],), ([6, 7, 8],)]
    )


def test_small_bucket_is_verified_in_one_pass_even_with_unmatched_pivot(
    session, monkeypatch
):
    rows = [(node << 8, 0, f"a b c {node // 2} -{node // 2}") for node in range(5)]
    texts_df = session.createDataFrame(rows, "node long, check long, text string")
    bucket_df = texts_df.select(lit(0).cast("long").alias("bucket"), "node")
    member_counts = []

    def record_member_count(members, block_weight):
        member_counts.append(members.count())
        return deal_into_blocks(members, block_weight)

    monkeypatch.setattr(verification, "deal_into_blocks", record_member_count)
    groups_df = find_near_duplicate_groups(
        texts_df, bucket_df, Jaccard(partial(word_shingles, size=1), 0.8, 512)
    )
    members_df = (
        groups_df.groupBy("group").agg(sort_array(collect_list("node"))).drop("group")
    )
    assert_same_rows(members_df, [([0, 256],), ([512, 768],)])
    assert member_counts == [5, 0]


def test_dissimilar_lines_are_rejected_without_sorting_shingles(monkeypatch):
    monkeypatch.setattr(
        verification, "distinct_values", lambda _: pytest.fail("sorted")
    )
    jaccard = Jaccard(partial(line_dedup.character_shingles, size=5), 0.8, 512)
    tile = [
        (seed, 1, f"{generate_text('shared', 30)} {generate_text(seed, 30)}")
        for seed in range(4)
    ]
    assert not list(jaccard.links(tile, None))


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_bitmap_filter_has_no_false_negatives_at_threshold(size):
    jaccard = Jaccard(list, 0.8, 512)
    for shingles in np.random.default_rng(0).integers(
        2**64, size=(100, size), dtype=np.uint64
    ):
        for length, expected in ((size * 4 // 5, [(1, 2)]), (size * 4 // 5 - 1, [])):
            assert (
                list(jaccard.links([(1, 1, shingles)], [(2, 1, shingles[:length])]))
                == expected
            )


@pytest.mark.parametrize("bins", [1, 13, 144])
def test_densify_fills_empty_bins_from_first_non_empty_probe(bins):
    def find_source_bin(filled: list[int], index: int) -> int:
        probes = (
            int(line_dedup._random_numbers(n * bins, bins)[index]) % bins
            for n in count()
        )
        return (
            index
            if index in filled
            else next(probe for probe in probes if probe in filled)
        )

    filled_bins = [
        Random(size).sample(range(bins), size) for size in range(1, bins + 1)
    ]
    minima = [
        [n if n in filled else line_dedup._EMPTY_BIN for n in range(bins)]
        for filled in filled_bins
    ]
    expected = [
        [find_source_bin(filled, index) for index in range(bins)]
        for filled in filled_bins
    ]
    assert line_dedup._densify(np.array(minima, np.uint32)).tolist() == expected


def test_signatures_and_exact_comparison_normalise_lines_identically():
    lines = ["ΟΔΟΣ ΣΤΟ Σ", "İZ", "\u3000ÉCOLE ẞ ǅ \U00010400\r", "A", "\xa0"]
    code_points, lengths = line_dedup._normalise_code_points(lines, 5)
    expected = [line_dedup._normalise_line(line, 5) for line in lines]
    assert "".join(map(chr, code_points)) == "".join(expected)
    assert lengths.tolist() == list(map(len, expected))


def test_has_word_matches_any_character_except_ascii_whitespace(session):
    texts = ["", " \t\n\v\f\r", "\r é", "\u3000", *map(chr, range(256))]
    texts_df = session.createDataFrame(
        [(text,) for text in [None, *texts]], "text string"
    )
    expected = [(None, None), *((text, bool(split(text))) for text in texts)]
    assert_same_rows(
        texts_df.select("text", has_word(col("text")).alias("worded")), expected
    )


def test_bitmap_prefilter_keeps_all_candidates_with_few_false_positives(session):
    nodes_df = session.range(20_000).select("id", xxhash64("id").alias("node"))
    filtered_rows = nodes_df.where(
        verification._bitmap_prefilter(nodes_df.where("id < 1000"))
    ).collect()
    assert {row.id for row in filtered_rows} >= set(range(1000))
    assert len(filtered_rows) < 2000


@pytest.mark.parametrize("size", [10, 1000])
def test_circulant_signature_match_rate_estimates_jaccard_similarity(size):
    matches = []
    for shingles in np.random.default_rng(0).integers(2**32, size=(200, size)):
        a, b = (
            circulant_signature(s, 210) for s in (shingles, shingles[: size * 8 // 10])
        )
        matches.append(a == b)
    assert np.mean(matches) == pytest.approx(0.8, abs=0.01)
    assert np.reshape(matches, (-1, 7, 30)).all(axis=1).mean() == pytest.approx(
        0.8**7, abs=0.02
    )


@pytest.mark.parametrize("length", [24, 104, 1004])
def test_line_banding_meets_target_recall_at_threshold(length):
    rng = Random(0)
    lsh = Banding.tuned(0.8, 0.01, 144)
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))
        for _ in range(2000)
    ]
    prefixes = [line[: (length - 4) * 8 // 10 + 4] for line in lines]
    a, b = (
        lsh.buckets(line_signatures(batch, 5, lsh.coordinates))
        for batch in (lines, prefixes)
    )
    assert (a == b).any(axis=1).mean() > 0.98


@pytest.mark.parametrize("length", [24, 104, 1004])
def test_default_line_banding_has_low_miss_rate_at_threshold(length):
    miss_rate = signature(drop_repeated_lines).parameters["miss_rate"].default
    rng = Random(1)
    lsh = Banding.tuned(0.8, miss_rate, line_dedup._MAX_SIGNATURE_LENGTH)
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))
        for _ in range(10_000)
    ]
    prefixes = [line[: (length - 4) * 8 // 10 + 4] for line in lines]
    a, b = (
        lsh.buckets(line_signatures(batch, 5, lsh.coordinates))
        for batch in (lines, prefixes)
    )
    assert (a != b).all(axis=1).mean() < 0.002
