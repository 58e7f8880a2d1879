"""Tests for encoding (checked against SentencePiece and brute-force segmentation) and round-trip decoding."""

import os
import random
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import (
    SentencePieceNormalizer,
    SentencePieceProcessor,
    sentencepiece_model_pb2,
)

from plugcast.llm import queries
from plugcast.llm.piece_codec import read_codec
from plugcast.llm.piece_lattice import Lattice, BoundedCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_document_rows,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import table


@pytest.fixture(scope="module")
def codec():
    return queries.load_production_codec()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )


def random_pieces(rng: random.Random, alphabet: str) -> dict[str, float]:
    multi_char_pieces = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(40)
    )
    return {piece: -rng.randint(1, 12) / 4 for piece in [*alphabet, *multi_char_pieces]}


def write_model_file(
    folder: Path, pieces: dict[str, float], kind: str, symbols=(), **normalizer_spec
) -> str:
    model = sentencepiece_model_pb2.ModelProto(
        trainer_spec={"model_type": kind}, normalizer_spec=normalizer_spec
    )
    model.pieces.add(piece="<unk>", type="UNKNOWN")
    for piece, score in pieces.items():
        model.pieces.add(piece=piece, score=score)
    for symbol in symbols:
        model.pieces.add(piece=symbol, type="USER_DEFINED")
    (folder / "made_up.model").write_bytes(model.SerializeToString())
    return str(folder / "made_up.model")


def test_corpus_encoding_matches_sentencepiece(spark, corpus_dir, library):
    texts = dict(
        queries.read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.piece_tokens(spark, corpus_dir).toArrow().to_pylist()
    assert {row["doc_id"]: row["token_ids"] for row in rows} == {
        i: library.encode(texts[i]) for i in texts
    }
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(text=st.text() | st.text(" ▁ethinga.,=-\n\t0é一个😀", max_size=60))
def test_arbitrary_text_encoding_matches_sentencepiece(codec, library, text):
    token_ids = codec.ids_of(text).tolist()
    assert token_ids == library.encode(text)
    assert codec.text_of(token_ids) == text.replace("▁", " ")


@pytest.mark.parametrize("kind", ["BPE", "UNIGRAM"])
@pytest.mark.parametrize("seed", range(12))
def test_encoding_matches_sentencepiece_with_ties_and_unknown_characters(
    tmp_path, kind, seed
):
    rng = random.Random(seed)
    whitespace_options = {
        "add_dummy_prefix": seed % 2 == 0,
        "remove_extra_whitespaces": seed % 3 == 0,
    }
    path = write_model_file(
        tmp_path, random_pieces(rng, "ab▁"), kind, **whitespace_options
    )
    tokenizer = read_codec(path)
    reference = SentencePieceProcessor(model_file=path)
    for _ in range(200):
        text = "".join(rng.choices("aaabbb ?!", k=rng.randrange(30)))
        assert tokenizer.ids_of(text).tolist() == reference.encode(text), text


def test_split_returns_highest_scoring_segmentation():
    pieces = random_pieces(random.Random(1), "ab")
    lattice = Lattice(list(pieces), list(pieces.values()), byte_pair=False)

    def get_best_score(word: str) -> float:
        return max(
            (
                pieces[p] + get_best_score(word[len(p) :])
                for p in pieces
                if word.startswith(p)
            ),
            default=0.0,
        )

    for word in map("".join, product("ab", repeat=9)):
        segmentation = [lattice.pieces[i] for i in lattice.split(word)]
        assert ("".join(segmentation), sum(map(pieces.get, segmentation))) == (
            word,
            get_best_score(word),
        )


def test_edge_case_and_long_texts_round_trip(spark, codec, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  blanks ",
        "<s></s><0x41>",
        generate_text(1, 50) * 5000,
        "e" * 200_000,
    ]
    docs = with_colliding_columns(
        documents(spark, make_document_rows(texts) * 2), "token_ids"
    )
    rows = codec.decode(codec.encode(docs).drop("text")).toArrow().to_pylist()
    assert_colliding_columns_preserved(rows)
    assert [row["text"] for row in rows] == texts * 2
    assert [row["token_ids"] for row in rows[: len(texts)]] == [
        None,
        *map(library.encode, texts[1:]),
    ]


def test_decodes_special_and_invalid_token_ids(spark, codec, library):
    edge_cases = [[1, 415, 2], [3 + 0xE4, 3 + 0xB8, 415], [0, 415], []]
    df = table(
        spark,
        [(ids,) for ids in [*edge_cases, [None, -1, 32_000]]],
        "token_ids array<bigint>",
    )
    assert [row.text for row in codec.decode(df).collect()] == list(
        map(library.decode, [*edge_cases, [0, 0, 0]])
    )


@pytest.mark.parametrize("kind", ["BPE", "UNIGRAM"])
@pytest.mark.parametrize("rules", ["identity", "nmt_nfkc", "nmt_nfkc_cf"])
def test_normalization_and_user_defined_symbols_match_sentencepiece(
    spark, tmp_path, kind, rules
):
    rng = random.Random(rules)
    spec = SentencePieceNormalizer(rule_name=rules).serialized_normalizer_spec()
    charsmap = sentencepiece_model_pb2.NormalizerSpec.FromString(
        spec
    ).precompiled_charsmap
    symbols = ["<A>", "<A>>", "<a▁b>", "▁#", "\n"]
    path = write_model_file(
        tmp_path,
        random_pieces(rng, "abé▁"),
        kind,
        symbols,
        precompiled_charsmap=charsmap,
    )
    tokenizer = read_codec(path)
    reference = SentencePieceProcessor(model_file=path)
    fragments = [*"aabbA  <>#\n\t\u00a0ａé", "e\u0301", "<A>", "<a b>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)]
    rows = tokenizer.decode(
        tokenizer.encode(documents(spark, make_document_rows(texts)))
    ).collect()
    for text, row in zip(texts, rows, strict=True):
        assert (row.token_ids, row.text) == (
            reference.encode(text),
            reference.decode(reference.encode(text)),
        ), text


@pytest.mark.parametrize("kind", ["BPE", "UNIGRAM"])
def test_consecutive_unknown_characters_merge_even_if_part_of_longer_pieces(
    tmp_path, kind
):
    path = write_model_file(tmp_path, {"▁": -1, "a": -1, "xyz": -2}, kind)
    assert read_codec(path).ids_of("a?x!za").tolist() == [1, 2, 0, 2]


def test_encode_adds_bos_and_eos_tokens(spark, codec, library):
    docs = documents(spark, make_document_rows([None, "", "one </s> text"]))
    rows = codec.encode(docs, verify=True, begin="<s>", end="</s>").collect()
    expected_ids = library.encode(["", "one </s> text"], add_bos=True, add_eos=True)
    assert [(row.token_ids, row.n_tokens) for row in rows] == [
        (None, 0),
        *zip(expected_ids, map(len, expected_ids)),
    ]
    assert all(row.round_trip for row in rows)
    with pytest.raises(ValueError, match="control pieces"):
        codec.encode(docs, end="<pad>")


@pytest.mark.parametrize(
    "model",
    [
        {"trainer_spec": {"model_type": "WORD"}},
        {"trainer_spec": {"treat_whitespace_as_suffix": True}},
        {"denormalizer_spec": {"precompiled_charsmap": b"rules"}},
        {"pieces": [{"piece": "a", "type": "UNUSED"}]},
    ],
)
def test_rejects_unsupported_models(tmp_path, model):
    (tmp_path / "made_up.model").write_bytes(
        sentencepiece_model_pb2.ModelProto(**model).SerializeToString()
    )
    with pytest.raises(ValueError, match="plain unigram or byte-pair"):
        read_codec(tmp_path / "made_up.model")


def test_bounded_cache_does_not_exceed_capacity():
    cache = BoundedCache(lambda n: 2 * n, capacity=10)
    assert [cache[n] for n in range(100)] == list(range(0, 200, 2))
    assert len(cache) <= 10
