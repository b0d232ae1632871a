import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cubemill.llm import inputs, queries
from cubemill.llm.encoding import ID_TYPE, Encoder, Encoding
from cubemill.llm.packing import (
    BestFitPacker,
    Piece,
    merge_leftovers,
    pack_documents,
    build_padded_sequences,
)
from tests.llm.corpus import documents, prose, read_texts, with_conflicting_columns


def encoder(encoding):
    tokenizer = Tokenizer.from_file(encoding.tokenizer_file)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, encoding.end_id],
        ID_TYPE,
    )


def sequence_lengths(pieces):
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def pack_lengths(lengths, packer):
    pieces = (
        Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in enumerate(lengths)
    )
    closed_windows = [window for piece in pieces for window in packer.place(piece)]
    assert len(packer.open) <= packer.open_windows
    return closed_windows + list(merge_leftovers(packer.open, packer.max_padding))


def test_packer_uses_best_fit_and_closes_fullest_window():
    windows = pack_lengths(
        [5, 7, 2, 6, 4], BestFitPacker(10, open_windows=2, max_padding=10)
    )
    assert [[piece.doc_id for piece in window.pieces] for window in windows] == [
        [1, 2],
        [3, 4],
        [0],
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 70), max_size=60), st.integers(1, 5), st.integers(0, 32))
def test_every_token_is_packed_once_with_bounded_padding(
    lengths, open_windows, max_padding
):
    windows = pack_lengths(lengths, BestFitPacker(32, open_windows, max_padding))
    pieces = [piece for window in windows for piece in window.pieces]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    packed_tokens = sorted(
        (piece.doc_id, position) for piece in pieces for position in piece.ids
    )
    assert packed_tokens == [
        (doc_id, position)
        for doc_id, size in enumerate(lengths)
        for position in range(size)
    ]
    for window in windows:
        assert (
            0 <= window.room == 32 - sum(len(piece.ids) for piece in window.pieces) < 32
        )
    assert sum(window.room > max_padding for window in windows) <= 1


def test_query_covers_each_document_exactly(spark, data_dir):
    encode = encoder(inputs.load_training_encoding())
    texts = read_texts(data_dir)
    token_ids = {doc_id: encode(text) for doc_id, text in texts.items()}
    packed_counts = defaultdict(int)
    pieces = sorted(queries.packed_pieces(spark, data_dir).collect())
    for doc_id, start, length, checksum, doc_tokens, _, _ in pieces:
        assert (start, doc_tokens) == (packed_counts[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(token_ids[doc_id]) for doc_id in texts}
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)


def test_edge_case_token_ids_match_reference_tokenizer(spark):
    texts = [
        None,
        "",
        " \n",
        "It's ΟΔΟΣ é ́x\xa0y",
        "a<|endoftext|> 12",
        prose(1, 9000) + " a`b `",
    ]
    docs_df = with_conflicting_columns(documents(spark, list(enumerate(texts))))
    whitespace_preserving_encoding = Encoding(
        inputs.tokenizer_file("byte_bpe_50k.json"), end_id=50256
    )
    for encoding in (inputs.load_training_encoding(), whitespace_preserving_encoding):
        actual, encode = defaultdict(bytes), encoder(encoding)
        for piece in sorted(pack_documents(docs_df, encoding).collect()):
            actual[piece.doc_id] += piece.ids
        assert actual == {
            doc_id: encode(text).tobytes() for doc_id, text in enumerate(texts)
        }


def test_token_ids_are_consistent_across_cache_hits_and_evictions(monkeypatch):
    monkeypatch.setattr("cubemill.llm.encoding._REMEMBERED_BYTES", 20_000)
    encoding = inputs.load_training_encoding()
    caching_encoder = Encoder(
        encoding, Path(encoding.tokenizer_file).read_text(encoding="utf-8")
    )
    encode = encoder(encoding)
    for num_words in (100, 300, 50, 2000, 2100):
        text = prose(1, num_words)
        (token_ids,) = caching_encoder.documents(pa.array([text]))
        assert token_ids.tolist() == encode(text).tolist()


def test_packs_duplicate_and_null_id_rows_and_pads_sequences(spark):
    encoding = inputs.load_training_encoding()
    for rows, expected_length in (
        ([(1, ""), (1, ""), (None, None)], 16),
        ([(1, "")] * 4, 4),
    ):
        pieces_df = pack_documents(documents(spark, rows), encoding, capacity=16)
        (sequence,) = build_padded_sequences(pieces_df, capacity=16, pad_id=7).collect()
        assert sequence.lengths == [1] * len(rows)
        assert (
            np.frombuffer(sequence.ids, ID_TYPE).tolist()
            == ([2] * len(rows) + [7] * 16)[:expected_length]
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(documents(spark, []), inputs.load_training_encoding()).collect()
        == []
    )
