import random
import struct

import pytest
import sentencepiece

from tallyworks.llm.piece_model import load_piece_model
from tallyworks.llm.pieces import decode_pieces, encode_pieces
from tallyworks.llm.tables import PIECE_MODEL, resolve_tokenizer_path
from tallyworks.llm.viterbi import Segmenter
from tallyworks.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_row_wise_operator,
    collect_column,
    documents,
    prose,
)

NORMAL, UNKNOWN, USER_DEFINED = 1, 2, 4


@pytest.fixture(scope="module")
def model():
    return load_piece_model(resolve_tokenizer_path(PIECE_MODEL))


def encode_with_sentencepiece(model, texts):
    return sentencepiece.SentencePieceProcessor(model_proto=model.definition).encode(
        [text or "" for text in texts]
    )


def write_unigram_model(path, pieces) -> str:
    """Serialise (piece, score, type) tuples to a SentencePiece protobuf model file and return its path."""
    entries = (
        bytes([10, len(piece.encode())])
        + piece.encode()
        + struct.pack("<BfBB", 21, score, 24, piece_type)
        for piece, score, piece_type in [("<unk>", 0, UNKNOWN), *pieces]
    )
    path.write_bytes(b"".join(bytes([10, len(entry)]) + entry for entry in entries))
    return str(path)


def test_token_ids_match_sentencepiece_and_round_trip(spark, model):
    rng = random.Random(0)
    pieces = [piece.replace("▁", " ") for piece in model.ids]
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> </s> <unk> <0x41>",
        *(f"{' ' * n}a{' ' * n}" for n in range(40)),
        *map(prose, range(20)),
        *("".join(rng.choices(pieces, k=40)) for _ in range(300)),
        *("".join(rng.choices("aeinst  -=\r\n", k=200)) for _ in range(100)),
    ]
    encoded_df = encode_pieces(documents(spark, texts), model, verify=True)
    rows = decode_pieces(encoded_df, model, name="again").orderBy("doc_id").collect()
    assert [row.ids for row in rows] == encode_with_sentencepiece(model, texts)
    assert all(
        row.round_trip
        and row.again == (row.text or "")
        and row.n_tokens == len(row.ids)
        for row in rows
    )


def test_literal_whitespace_marker_fails_round_trip_check(spark, model):
    (row,) = encode_pieces(documents(spark, ["a▁b ▁"]), model, verify=True).collect()
    assert [row.ids] == encode_with_sentencepiece(
        model, ["a▁b ▁"]
    ) and not row.round_trip


def test_unigram_model_selects_highest_scoring_segmentation(spark, tmp_path):
    rng = random.Random(1)
    vocab = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(90)
    }
    scored_pieces = [
        (piece, -rng.uniform(1, 9), NORMAL) for piece in sorted(vocab | set("▁abc"))
    ]
    model = load_piece_model(
        write_unigram_model(tmp_path / "unigram.model", scored_pieces)
    )
    texts = ["".join(rng.choices("aabbcc xy", k=30)) for _ in range(100)]
    token_ids = collect_column(encode_pieces(documents(spark, texts), model), "ids")
    # Ignore order: permutations of the same pieces score equally, so floating-point rounding breaks the tie.
    assert list(map(sorted, token_ids)) == list(
        map(sorted, encode_with_sentencepiece(model, texts))
    )


def test_tie_break_prefers_longer_last_piece():
    segmenter = Segmenter({"a": -1.0, "aa": -1.5}, by_merging=False)
    assert list(segmenter.split(["aaa"])) == [("aaa", ["a", "aa"])]


def test_common_prefix_is_scored_once(model):
    words = ["▁international", "▁inter", "▁internal", "▁other", "▁interns", "▁inter"]
    segmenter = Segmenter(model.scores, by_merging=True)
    assert all("".join(pieces) == word for word, pieces in segmenter.split(words))
    assert segmenter.columns == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


def test_decodes_edge_case_ids_without_error(spark, model):
    the_id = model.ids["▁the"]
    id_sequences = [
        None,
        [],
        [1, 2],
        [1, the_id, the_id, 2],
        [the_id, None, -1, 10**6],
        [model.byte_ids[0xFF]],
    ]
    df = literal_table(spark, enumerate(id_sequences), "doc_id int, ids array<int>")
    assert collect_column(decode_pieces(df, model), "text") == [
        "",
        "",
        "",
        "the the",
        "the" + " ⁇ " * 3,
        "�",
    ]


@pytest.mark.parametrize("piece", [("a▁b", -1, NORMAL), ("<tag>", 0, USER_DEFINED)])
def test_rejects_model_incompatible_with_per_word_encoding(tmp_path, piece):
    with pytest.raises(ValueError, match="word by word"):
        load_piece_model(write_unigram_model(tmp_path / "odd.model", [piece]))


def test_handles_edge_case_rows(spark, model):
    assert_row_wise_operator(
        spark, lambda docs: encode_pieces(docs, model), ["ids", "n_tokens"]
    )
