"""Tests comparing the lattice-based tokenizer with the sentencepiece library on synthetic texts."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, tokenizer_path
from tillscope.llm.piece_model import PieceModel
from tillscope.llm.sentence_pieces import decode_pieces, encode_pieces
from tillscope.runtime.frames import create_local_dataframe


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def test_encode_and_decode_match_sentencepiece(path, library):
    model = PieceModel(Path(path).read_bytes())
    pieces = st.integers(259, 31_999).map(library.id_to_piece) | st.sampled_from(
        [" ", " " * 17, "\n", "aaaaa", "<s>", "<0x41>"]
    )

    @settings(deadline=None, max_examples=120)
    @given(st.lists(st.lists(pieces).map("".join) | st.text(), max_size=12))
    def assert_matches_reference(texts):
        ids, offsets = model.encode(pa.array(texts, pa.string()))
        expected = [library.encode(text) for text in texts]
        assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == expected
        assert model.decode(ids, offsets) == [
            library.decode(token_ids) if token_ids else "" for token_ids in expected
        ]

    assert_matches_reference()


@pytest.mark.parametrize("unit", ["a", " ", "-", "then", "é"])
def test_encodes_words_longer_than_the_indexed_window(path, library, unit):
    texts = [
        " ".join(f"before{i}x" for i in range(50)),
        unit * (300_001 // len(unit)),
        "and after it",
    ]
    ids, offsets = PieceModel(Path(path).read_bytes()).encode(pa.array(texts))
    assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == library.encode(texts)


def test_encodes_and_decodes_every_row_without_truncation(spark, path, library):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        " leading and trailing  ",
        "own ▁ mark",
        " ".join(f"w{i}" for i in range(90_000)),
    ]
    encoded_df = encode_pieces(
        documents(spark, [(None, text, None, text) for text in texts]),
        path,
        keep=["doc_id", "source"],
    )
    rows = encoded_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == library.encode(row.source or "")
        assert row.round_trip == (row.source != "own ▁ mark")
    for row in decode_pieces(encoded_df, path, keep=["source"]).collect():
        assert row.text == (row.source or "").replace("▁", " ")


def test_decode_handles_null_special_and_invalid_ids(spark, path, library):
    word_ids = library.encode("word")
    rows = enumerate(
        [None, [], [1, *word_ids, 2], [*word_ids, None, -5, 10**6], [3 + 0xFF]]
    )
    decoded_df = decode_pieces(
        create_local_dataframe(spark, rows, "doc_id long, ids array<int>"), path
    )
    assert [row.text for row in sorted(decoded_df.collect())] == [
        "",
        "",
        "word",
        "word" + " ⁇ " * 3,
        "�",
    ]
