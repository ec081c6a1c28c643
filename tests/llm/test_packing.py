"""Test sequence packing against the reference tokenizer, and check Hilbert curve properties."""

import zlib
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from wicketflow.llm import tokenization
from wicketflow.llm.hilbert import hilbert_keys
from wicketflow.llm.packing import assemble_sequences, pack_documents
from wicketflow.llm.queries import packed_sequences, word_vocabulary

# Text fragments whose normalisation or splitting may depend on adjacent characters.
_EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "'s",
    "Σ",
    "İ",
    "e",
    "\N{COMBINING ACUTE ACCENT}",
    "\xa0",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(word_vocabulary().path))


def _encode_with_eos(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("by_word", [True, False])
def test_packing_round_trips_document_tokens(session, tokenizer, by_word):
    rows = [
        *((n, generate_text(n % 300, n % 300 % 40)) for n in range(600)),
        *EDGE_CASE_ROWS,
    ]
    vocabulary = replace(word_vocabulary(), by_word=by_word)
    packed_df = pack_documents(documents(session, rows), vocabulary, sequence_length=64)

    unpacked, token_stream = [], []
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    for chunk in chunks:
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        if chunk.start == 0:
            unpacked.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.sequence_id, chunk.offset) == divmod(len(token_stream), 64)
        assert (
            chunk.start == len(unpacked[-1][2])
            and chunk.length == len(ids) <= 64 - chunk.offset
        )
        unpacked[-1][2].extend(ids)
        token_stream.extend(ids)
    expected = [(doc_id, _encode_with_eos(tokenizer, text)) for doc_id, text in rows]
    assert_same_rows(unpacked, [(doc_id, len(ids), ids) for doc_id, ids in expected])
    assert all(a.curve_key <= b.curve_key for a, b in pairwise(chunks))

    sequences = sorted(assemble_sequences(packed_df, 64, pad_id=7).collect())
    padded_ids = np.frombuffer(
        b"".join(sequence.ids for sequence in sequences), "<u4"
    ).tolist()
    assert padded_ids == token_stream + [7] * (-len(token_stream) % 64)


def test_packing_groups_documents_by_topic_and_computes_correct_checksums(
    session, tokenizer, tmp_path
):
    texts = [f"{generate_text(n % 8, 100)} {generate_text(n, 10)}" for n in range(200)]
    documents(session, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    chunks = packed_sequences(session, tmp_path).sort("sequence_id", "offset").collect()

    assert np.mean([a.doc_id % 8 == b.doc_id % 8 for a, b in pairwise(chunks)]) > 0.7
    for chunk in chunks:
        ids = _encode_with_eos(tokenizer, texts[chunk.doc_id])[
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_word_encoder_matches_tokenizer_despite_cache_eviction(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenization, "_MOST_REMEMBERED_BYTES", 2000)
    encoder = tokenization.WordEncoder(tokenizer.to_str())
    text_strategy = st.lists(
        st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=4)
    ).map("".join)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(text_strategy, min_size=1, max_size=4))
    def assert_matches_tokenizer(texts: list[str]) -> None:
        ids, lengths = encoder.encode(pa.array(texts))
        actual = [
            [*token_ids.tolist(), 1]
            for token_ids in np.split(ids, lengths.cumsum()[:-1])
        ]
        assert actual == [_encode_with_eos(tokenizer, text) for text in texts]

    assert_matches_tokenizer()


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
