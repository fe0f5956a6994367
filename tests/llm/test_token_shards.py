"""Tests comparing token shards of synthetic texts with the reference tokenizer."""

import io
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    tokenizer_path,
)
from tillscope.llm.seekable import SeekableReader, SeekableWriter
from tillscope.llm.token_encoder import TokenEncoder
from tillscope.llm.token_shards import read_token_shards, write_token_shards
from tillscope.runtime.frames import create_local_dataframe

TEXT_FRAGMENTS = [
    *"a B 's 'LL ' . , ! 1 é É İ Σ ß <|endoftext|> <|EndOfText|> < 漢".split(),
    *" \n\t\x0b\x1c\x85 ́̊",
]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(vocabulary):
    tokenizer_json = Path(tokenizer_path(vocabulary)).read_text(encoding="utf-8")
    encoder = TokenEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        actual = pa.ListArray.from_arrays(
            *reversed(encoder.encode(pa.array(texts, pa.string())))
        )
        assert actual.to_pylist() == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


def test_reads_all_or_only_requested_documents_from_shards(spark, tmp_path):
    path = tokenizer_path("word_bpe_49k.json")
    shard_dir = str(tmp_path / "with blank")
    texts = {
        7 * i - 20: text
        for i, text in enumerate([*EDGE_CASE_TEXTS, *(f"text {j}" for j in range(60))])
    }
    documents_df = documents(
        spark, [*reversed(texts.items()), (1, texts[1]), (None, "lost")]
    )
    manifest_df = write_token_shards(
        documents_df, shard_dir, path, end_id=1, shard_tokens=10
    )
    Path(shard_dir, "tokens-of-a-failed-attempt.zst").write_bytes(b"half")

    tokenizer = Tokenizer.from_file(path)
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts.values()
    ]
    expected = {
        doc_id: (doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for doc_id, token_ids, start in zip(
            texts, ids, accumulate(map(len, ids), initial=0)
        )
    }
    assert manifest_df.count() > 8
    assert index_by_doc_id(read_token_shards(spark, shard_dir)) == expected
    requested_ids_df = create_local_dataframe(
        spark, [[-99], [-20], [8], [8], [9], [400], [10**9], [None]], "doc_id long"
    )
    assert index_by_doc_id(read_token_shards(spark, shard_dir, requested_ids_df)) == {
        doc_id: expected[doc_id] for doc_id in (-20, 8, 400)
    }
    with pytest.raises(FileExistsError):
        write_token_shards(documents_df, shard_dir, path, end_id=1)


def test_frames_are_standard_zstd_and_corruption_is_isolated_per_frame():
    frames = [b"first", b"", b"second frame", b"third" * 1000]
    stream = io.BytesIO()
    writer = SeekableWriter(stream)
    for frame in frames:
        writer.add(frame)
    writer.finish()
    data = stream.getvalue()
    assert zstandard.ZstdDecompressor().stream_reader(
        data, read_across_frames=True
    ).read() == b"".join(frames)

    # Deliberately corrupt one frame.
    corrupted_reader = SeekableReader(
        pa.BufferReader(data.replace(b"second", b"secont"))
    )
    assert list(corrupted_reader.read([0, 1, 3])) == [frames[0], frames[1], frames[3]]
    with pytest.raises(ValueError, match="Frame 2"):
        list(corrupted_reader.read([2]))
    for truncated in (data[:-1], data[1:], b""):
        with pytest.raises(ValueError, match="seek table"):
            SeekableReader(pa.BufferReader(truncated))
