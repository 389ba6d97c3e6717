import struct
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_TEXTS, collect_sorted_by_id, documents
from tests.support import create_df
from tidecast.llm import queries, unigram
from tidecast.llm.trie import DoubleArrayTrie
from tidecast.llm.unigram import (
    SPACE_MARKER,
    UNKNOWN_PENALTY,
    PieceModel,
    decode_pieces,
    encode_pieces,
)


def build_unigram_model_proto(processor: sentencepiece.SentencePieceProcessor) -> bytes:
    """Build a serialized unigram model protobuf with the processor's pieces and synthetic log scores."""
    normal, unknown, control, byte = 1, 2, 3, 6
    scores = np.random.default_rng(0).uniform(-12, -2, len(processor))
    serialized_pieces = b""
    for i, score in enumerate(scores):
        piece_type = (
            byte
            if processor.is_byte(i)
            else control if processor.is_control(i) else unknown if i == 0 else normal
        )
        piece = processor.id_to_piece(i).encode()
        fields = (
            bytes([0x0A, len(piece)])
            + piece
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        serialized_pieces += bytes([0x0A, len(fields)]) + fields
    unigram_with_byte_fallback = b"\x12\x05\x18\x01\x98\x02\x01"
    preserve_whitespace = b"\x1a\x02\x20\x00"
    return serialized_pieces + unigram_with_byte_fallback + preserve_whitespace


@pytest.fixture(scope="module")
def path():
    return queries.get_tokenizer_path(queries.PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel.load(path)


@settings(deadline=None)
@given(
    st.sets(st.text("abcé😀", min_size=1, max_size=5), max_size=30),
    st.text("abcdé😀", max_size=20),
)
def test_trie_finds_every_key_at_every_position(keys, text):
    ids = {key: key_id for key_id, key in enumerate(sorted(keys))}
    matches = DoubleArrayTrie(ids).matches(
        np.array([*map(ord, text)], int), np.array([0, len(text)])
    )
    actual = {
        (start, length, key_id)
        for length, (starts, key_ids) in enumerate(matches, 1)
        for start, key_id in zip(starts, key_ids)
    }
    assert actual == {
        (start, len(key), ids[key])
        for key in ids
        for start in range(len(text))
        if text.startswith(key, start)
    }


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(
        st.text(f"abé{SPACE_MARKER}", min_size=1, max_size=4),
        st.floats(-9, -0.1),
        min_size=1,
        max_size=15,
    ),
    st.lists(st.text(f"ab é😀{SPACE_MARKER}", max_size=12), max_size=4),
)
def test_encode_finds_highest_scoring_segmentation(scores, texts):
    model = PieceModel(dict(enumerate(scores.items(), 256)), range(256))
    scores_by_text = {
        piece.replace(SPACE_MARKER, " "): score for piece, score in scores.items()
    }

    @cache
    def best_score(suffix: str) -> float:
        if not suffix:
            return 0.0
        candidates = {
            suffix[0]: min(scores.values()) - UNKNOWN_PENALTY
        } | scores_by_text
        return max(
            score + best_score(suffix[len(piece) :])
            for piece, score in candidates.items()
            if suffix.startswith(piece)
        )

    ids = model.encode(pa.array(texts, pa.string()))
    assert model.decode(ids).to_pylist() == texts
    assert list(model.describe(ids)["log_score"]) == pytest.approx(
        [best_score(f" {text}" if text else "") for text in texts]
    )


def test_tied_segmentations_prefer_longer_last_piece():
    pieces = [(SPACE_MARKER, -1.0), ("a", -1.0), ("aa", -1.0)]
    ids = PieceModel(dict(enumerate(pieces, 256)), range(256)).encode(pa.array(["aaa"]))
    assert ids.to_pylist() == [[256, 257, 258]]


def test_encoding_is_independent_of_long_segment_threshold(model, monkeypatch):
    tied_model = PieceModel(
        dict(
            enumerate(
                [(SPACE_MARKER, -1.0), ("a", -1.0), ("aa", -2.0), ("aaa", -3.0)], 256
            )
        ),
        range(256),
    )
    texts = pa.array(
        [*EDGE_CASE_TEXTS[1:-1], "=" * 1000 + " " * 700 + "ab" * 300 + "😀"]
    )

    def encode_with_threshold(threshold: int) -> list:
        monkeypatch.setattr(unigram, "_LONG_STRETCH", threshold)
        return [
            piece_model.encode(texts).to_pylist() for piece_model in (model, tied_model)
        ]

    assert (
        encode_with_threshold(1)
        == encode_with_threshold(256)
        == encode_with_threshold(10**6)
    )


def test_unigram_model_ids_match_sentencepiece(path, corpus, tmp_path):
    model_file = tmp_path / "unigram.model"
    model_file.write_bytes(
        build_unigram_model_proto(sentencepiece.SentencePieceProcessor(model_file=path))
    )
    processor = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    words = sorted(
        {word for text in list(corpus.values())[:100] for word in text.split()}
    )
    texts = [*words, "  two  blanks, a\ttab \n", "Ünï 東京は晴れ 😀👍🏽"]
    actual = PieceModel.load(str(model_file)).encode(pa.array(texts)).to_pylist()
    # Compare sorted IDs: permutations of the same pieces score equally, so floating-point rounding breaks the tie.
    assert [sorted(ids) for ids in actual] == [
        sorted(ids) for ids in processor.encode(texts)
    ]
    assert processor.decode(actual) == texts


def test_edge_case_texts_round_trip(spark, model, path):
    encoded_df = encode_pieces(documents(spark, EDGE_CASE_TEXTS), model)
    rows = collect_sorted_by_id(decode_pieces(encoded_df, model, text_col="decoded"))
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    for row, text in zip(rows, EDGE_CASE_TEXTS, strict=True):
        assert row["decoded"] == processor.decode(row["ids"]) == (text or "")
        assert row["round_trip"] and row["n_tokens"] == len(row["ids"])
        assert row["n_byte_tokens"] == sum(map(processor.is_byte, row["ids"]))
    assert rows[0]["ids"] == [] and rows[0]["log_score"] == 0


def test_decode_handles_null_and_invalid_ids(spark, model):
    letter_a, lone_lead_byte = 3 + ord("a"), 3 + 0xC3
    id_lists = [None, [], [1, letter_a, None, -5, 10**6, 2], [lone_lead_byte, letter_a]]
    rows = collect_sorted_by_id(
        decode_pieces(
            create_df(spark, "doc_id int, ids array<int>", enumerate(id_lists)), model
        )
    )
    assert [row["text"] for row in rows] == ["", "", "a", "�a"]


def test_report_ids_decode_to_original_corpus(spark, data_dir, corpus, path):
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = collect_sorted_by_id(queries.piece_encoding(spark, data_dir))
    assert {
        row["doc_id"]: processor.decode(row["ids"]) for row in rows if row["round_trip"]
    } == corpus
    assert sum(row["n_tokens"] for row in rows) <= 1.02 * sum(
        map(len, processor.encode(list(corpus.values())))
    )


def test_decode_handles_duplicate_rows_column_collision_and_empty_input(spark, model):
    df = create_df(
        spark,
        "doc_id int, TEXT int, ids array<int>",
        [(1, 7, [3 + ord("a")] * 10**6)] * 2,
    )
    assert [
        row["text"]
        for row in collect_sorted_by_id(decode_pieces(df, model).drop("ids"))
    ] == ["a" * 10**6] * 2
    empty_df = decode_pieces(df.filter("false"), model)
    assert empty_df.columns == ["doc_id", "ids", "text"] and empty_df.isEmpty()


def test_report_scores_match_reference_viterbi_search(spark, data_dir, corpus, path):
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    normal_ids = [
        i
        for i in range(1, len(processor))
        if not processor.is_byte(i) and not processor.is_control(i)
    ]
    harmonic_sum = sum(1 / rank for rank in range(1, len(normal_ids) + 1))
    scores = {
        processor.id_to_piece(i).replace(SPACE_MARKER, " "): -np.log(
            rank * harmonic_sum
        )
        for rank, i in enumerate(normal_ids, 1)
    }
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY
    max_piece_length = max(map(len, scores))
    for row in collect_sorted_by_id(queries.piece_encoding(spark, data_dir))[:40]:
        text, best_scores = " " + corpus[row["doc_id"]], [0.0]
        for end in range(1, len(text) + 1):
            starts = range(max(end - max_piece_length, 0), end)
            best_scores.append(
                max(
                    best_scores[-1] + unknown_score,
                    *(
                        best_scores[start] + scores.get(text[start:end], -np.inf)
                        for start in starts
                    ),
                )
            )
        assert row["log_score"] == pytest.approx(best_scores[-1])
