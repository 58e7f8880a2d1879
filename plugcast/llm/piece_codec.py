"""Encode and decode whole texts with a SentencePiece vocabulary, in one pass without a shuffle.

The ``sentencepiece`` package is used only to read the model file and apply its normalisation rules, if
any; ``piece_lattice`` handles segmentation. Token ids are cached per word in a bounded cache.
"""

import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from plugcast.llm.frames import with_struct_fields
from plugcast.llm.piece_lattice import Lattice, BoundedCache
from plugcast.llm.texts import map_texts

SPACE_MARK = "▁"

_ESCAPED_BYTE_RE = re.compile("[\udc80-\udcff]")
# Score per byte, excluding the first, for user-defined pieces in a unigram model.
_SYMBOL_BONUS = 0.1


@dataclass(eq=False, repr=False)
class PieceCodec:
    """A SentencePiece tokenizer with whitespace and unknown-character handling. Create with ``read_codec``.

    ``surfaces`` maps each id to its decoded bytes. ``fixed_ids`` holds the pieces that are extracted
    before segmentation, and ``rewriter`` applies the model's normalisation rules.
    """

    lattice: Lattice
    surfaces: list[bytes]
    unknown_id: int
    byte_ids: dict[int, int]
    control_ids: dict[str, int]
    fixed_ids: dict[str, int]
    leading_space: bool
    squeeze_spaces: bool
    rewriter: "SentencePieceProcessor | None"

    def __post_init__(self):
        vocab = [
            *enumerate(self.lattice.pieces),
            *((i, piece) for piece, i in self.fixed_ids.items()),
        ]
        self.word_starts = {i for i, piece in vocab if piece.startswith(" ")}
        longest_first = sorted(self.fixed_ids, key=len, reverse=True)
        self.fixed = re.compile(f"({'|'.join(map(re.escape, longest_first))})")
        self.word = _build_word_pattern(list(self.lattice.priorities))
        self.letters = {piece for piece in self.lattice.pieces if len(piece) == 1}
        self.known_words = BoundedCache(
            self._packed_ids, weigh=lambda word: 1 + len(word) // 16
        )

    def encode(
        self,
        docs: DataFrame,
        verify: bool = False,
        begin: str | None = None,
        end: str | None = None,
    ) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens``. Null texts get null ids and a token count of 0.

        ``begin`` and ``end`` are control pieces, such as ``<s>`` and ``</s>``, added around every text;
        an empty text produces only these ids. ``verify`` decodes the ids and adds ``round_trip``, which is
        true if the result equals the input. The round trip fails if the model normalises characters or
        collapses spaces, or if the text contains the whitespace marker U+2581, which decodes to a space.
        """
        bos_ids = self._marker(begin)
        eos_ids = self._marker(end)
        fields = {"token_ids": pa.list_(pa.int32()), "n_tokens": pa.int64()}
        if verify:
            fields["round_trip"] = pa.bool_()

        def encode_text(text: str | None) -> dict:
            if text is None:
                return {"n_tokens": 0, "round_trip": True}
            ids = np.concatenate([bos_ids, self.ids_of(text), eos_ids])
            round_trips = verify and self.text_of(ids.tolist()) == text
            return {"token_ids": ids, "n_tokens": len(ids), "round_trip": round_trips}

        return with_struct_fields(docs, map_texts(encode_text, pa.struct(fields)))

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``text`` column. A null array decodes to null.

        Control ids produce no output, null and out-of-vocabulary ids decode to the unknown piece, and
        each invalid UTF-8 byte is replaced with U+FFFD.
        """

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                id_lists = (
                    ids.values.to_numpy().tolist() if ids.is_valid else None
                    for ids in batch
                )
                yield pa.array(
                    [None if ids is None else self.text_of(ids) for ids in id_lists],
                    pa.string(),
                )

        max_id = len(self.surfaces) - 1
        unknown_id = F.lit(self.unknown_id)
        valid_ids = F.transform(
            "token_ids", lambda i: F.when(i.between(0, max_id), i).otherwise(unknown_id)
        )
        return df.withColumn("text", F.arrow_udf(decode_batches, "string")(valid_ids))

    def ids_of(self, text: str) -> np.ndarray:
        """Encode a text. Unknown characters use byte fallback if available, otherwise one unknown id per run."""
        text = self._normalized(text).replace(SPACE_MARK, " ")
        packed = []
        for part in self.fixed.split(text) if self.fixed_ids else [text]:
            if part in self.fixed_ids:
                packed.append(array("i", [self.fixed_ids[part]]))
            else:
                packed.extend(
                    map(self.known_words.__getitem__, self.word.findall(part))
                )
        ids = np.frombuffer(b"".join(packed), np.int32)
        if self.byte_ids:
            return ids
        is_unknown = ids == self.unknown_id
        return np.delete(ids, np.flatnonzero(is_unknown[1:] & is_unknown[:-1]))

    def text_of(self, ids: Sequence[int]) -> str:
        text_bytes = b"".join(map(self.surfaces.__getitem__, ids))
        first_id = next((i for i in ids if self.surfaces[i]), self.unknown_id)
        if self.leading_space and first_id in self.word_starts:
            text_bytes = text_bytes[1:]
        try:
            return text_bytes.decode()
        except UnicodeDecodeError:
            return _ESCAPED_BYTE_RE.sub(
                "�", text_bytes.decode(errors="surrogateescape")
            )

    def _marker(self, piece: str | None) -> np.ndarray:
        if piece is not None and piece not in self.control_ids:
            raise ValueError(
                f"{piece!r} is none of the control pieces {list(self.control_ids)}"
            )
        return np.int32([] if piece is None else [self.control_ids[piece]])

    def _normalized(self, text: str) -> str:
        if self.rewriter is not None:
            return self.rewriter.normalize(text)
        if self.squeeze_spaces:
            text = " ".join(filter(None, text.split(" ")))
        return " " + text if text and self.leading_space else text

    def _packed_ids(self, word: str) -> bytes:
        pieces = self.lattice.split(word)
        if self.letters.issuperset(word):
            return array("i", pieces).tobytes()
        ids = array("i")
        for piece in pieces:
            if isinstance(piece, int):
                ids.append(piece)
            elif self.byte_ids:
                ids.extend(self.byte_ids[byte] for byte in piece.encode())
            else:
                ids.append(self.unknown_id)
        return ids.tobytes()


def _build_word_pattern(pieces: list[str]) -> re.Pattern:
    """Build a pre-tokenization regex that splits text only at boundaries no piece can span.

    This lets words be encoded independently. Characters that co-occur in a piece belong to one character
    class, and a word is a run of one class. Spaces attach to the following word, unless a piece contains
    a non-leading space, in which case they are treated as ordinary characters.
    """
    if not any(" " in piece.lstrip(" ") for piece in pieces):
        pieces = [piece.lstrip(" ") for piece in pieces]
    char_classes = []
    for chars in (set(piece) for piece in pieces if len(piece) > 1):
        if not any(chars <= char_class for char_class in char_classes):
            merged = chars.union(
                *(char_class for char_class in char_classes if chars & char_class)
            )
            char_classes = [
                merged,
                *(char_class for char_class in char_classes if not chars & char_class),
            ]
    char_classes.sort(key=len, reverse=True)
    class_patterns = [
        f"[{re.escape(''.join(sorted(char_class)))}]+" for char_class in char_classes
    ]
    unknown_pattern = f"[^ {re.escape(''.join(sorted(set().union(*pieces))))}]+"
    return re.compile(
        f" *(?:{'|'.join([*class_patterns, unknown_pattern, '.'])})", re.DOTALL
    )


def read_codec(model_path: str | Path) -> PieceCodec:
    """Load a unigram or BPE ``.model`` file on the machine that submits the job.

    Executors need ``sentencepiece`` only if the model has normalisation rules, such as NFKC. Models that
    treat whitespace as a suffix, have denormalisation rules or contain unused pieces raise ``ValueError``
    to avoid incorrect encoding.
    """
    model_bytes = Path(model_path).read_bytes()
    model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    piece_types = model.SentencePiece
    if (
        trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
        or trainer.treat_whitespace_as_suffix
        or model.denormalizer_spec.precompiled_charsmap
        or any(piece.type == piece_types.UNUSED for piece in model.pieces)
    ):
        raise ValueError(f"{model_path} is not a plain unigram or byte-pair model")

    def get_ids_by_type(piece_type: int) -> dict[str, int]:
        return {
            p.piece.replace(SPACE_MARK, " "): i
            for i, p in enumerate(model.pieces)
            if p.type == piece_type
        }

    texts = [
        p.piece.replace(SPACE_MARK, " ") if p.type == piece_types.NORMAL else ""
        for p in model.pieces
    ]
    scores = [piece.score for piece in model.pieces]
    is_bpe = trainer.model_type == trainer.BPE
    byte_ids = {
        int(name[1:-1], 16): i for name, i in get_ids_by_type(piece_types.BYTE).items()
    }
    surfaces = [text.encode() for text in texts]
    surfaces[trainer.unk_id] = trainer.unk_surface.encode()
    for byte, i in byte_ids.items():
        surfaces[i] = bytes([byte])

    # BPE never merges user-defined pieces, whereas a unigram model must select them by score.
    user_symbols = get_ids_by_type(piece_types.USER_DEFINED)
    for symbol, i in user_symbols.items():
        surfaces[i] = symbol.encode()
        if not is_bpe:
            texts[i], scores[i] = symbol, _SYMBOL_BONUS * (len(surfaces[i]) - 1)
    return PieceCodec(
        Lattice(texts, scores, is_bpe),
        surfaces,
        trainer.unk_id,
        byte_ids,
        control_ids=get_ids_by_type(piece_types.CONTROL),
        fixed_ids=user_symbols if is_bpe else {},
        leading_space=normalizer.add_dummy_prefix,
        squeeze_spaces=normalizer.remove_extra_whitespaces,
        rewriter=(
            SentencePieceProcessor(model_proto=model_bytes)
            if normalizer.precompiled_charsmap
            else None
        ),
    )
