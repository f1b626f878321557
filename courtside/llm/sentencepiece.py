"""SentencePiece encoding and decoding over a trie of the distinct words of a batch.

A text is cut into marked words: blanks become ``▁`` and lead the word after
them.  The distinct words of a batch are sorted, which lays them out as a trie
in depth-first order, and each word continues the forward scores of the prefix
that it shares with the word before it.

The forward state of a prefix is the last piece of its best segmentation.  For
a vocabulary of merges, a segmentation is the one that merging yields exactly
if every two neighbours in it are what merging makes of the two alone, and
each prefix has one such segmentation.  So one step of the Viterbi recursion
keeps, of the pieces that end at a sign, the one that fits the state before it.
The ids equal those of the public library for the same model file.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from courtside.sources.tables import read_table

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"


class PieceCodec:
    """Encoder and decoder for one vocabulary of merges with byte pieces."""

    #: Words whose ids are remembered from batch to batch.
    remembered_words = 700_000

    def __init__(self, model: bytes):
        self.library = library = SentencePieceProcessor(model_proto=model)
        self.size = library.get_piece_size()
        self.names = [library.id_to_piece(i) for i in range(self.size)]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_unused(i) for i in range(self.size)]
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        of_byte = {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.bytes_of = [
            of_byte.get(i, b"" if special[i] else n.replace(MARK, " ").encode()) for i, n in enumerate(self.names)
        ]
        #: Trie of the pieces: sign to node; a node holds its piece's id under the empty string.
        self.pieces: dict = {}
        for i, n in enumerate(self.names):
            node = self.pieces
            if not special[i] and i not in of_byte:
                for sign in n:
                    node = node.setdefault(sign, {})
                node[""] = i
        self.fits: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, marked: str) -> list[int]:
        """Ids that merging makes of a piece of marked text.

        The line break keeps the blank that the library puts in front apart.
        """
        return self.library.encode("\n" + marked)[2:]

    def _fit(self, before: int, piece: int) -> bool:
        """Whether merging leaves the two pieces as they are; ``before`` is -1 at the start and after unknown signs."""
        if len(self.fits) > 1_000_000:
            self.fits.clear()
        pair = [i for i in (before, piece) if i >= 0]
        found = self.fits[before * self.size + piece] = self.merged("".join(self.names[i] for i in pair)) == pair
        return found

    def byte_ids_of(self, sign: str) -> list[int]:
        return [self.byte_ids[b] for b in sign.encode("utf-8", "replace")]

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of every distinct marked word (as 32-bit numbers), found depth-first over their trie."""
        found: dict[str, bytes] = {}
        # By length of prefix: its last piece, where that starts, and the pieces still open as (start, node).
        state, starts, opened, last = [-1], [0], [[]], ""
        fits, size, root = self.fits, self.size, self.pieces
        for word in sorted(words):
            if MARK * 2 in word:  # pieces of blanks alone all score the same, so their merges depend on order
                found[word] = pack(self.merged(word))
                continue
            shared = len(os.path.commonprefix((word, last)))
            del state[shared + 1 :], starts[shared + 1 :], opened[shared + 1 :]
            for end in range(shared, len(word)):
                sign, still, piece, since = word[end], [], -1, end
                for start, node in (*opened[end], (end, root)):
                    node = node.get(sign)
                    if node is None:
                        continue
                    still.append((start, node))
                    if piece < 0 and "" in node:
                        ends, before = node[""], state[start]
                        fit = fits.get(before * size + ends)
                        if fit or fit is None and self._fit(before, ends):
                            piece, since = ends, start
                state.append(piece)
                starts.append(since)
                opened.append(still)
            ids, end = [], len(word)
            while end:
                ids += [state[end]] if state[end] >= 0 else self.byte_ids_of(word[end - 1])[::-1]
                end = starts[end]
            found[word], last = pack(ids[::-1]), word
        return found

    def encode_texts(self, texts: list[str | None]) -> list[bytes]:
        """Ids of every text, as 32-bit numbers; null gives none."""
        words = [marked_words(text) for text in texts]
        distinct = set().union(*words)
        new = distinct - self.known.keys()
        if len(self.known) + len(new) > self.remembered_words:
            self.known, new = {}, distinct
        self.known |= self.encode_words(new)
        return [b"".join(map(self.known.__getitem__, own)) for own in words]

    def decode(self, ids: list[int]) -> str:
        """The text that the ids spell, without the blank that encoding puts in front."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


def pack(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def marked_words(text: str | None) -> list[str]:
    """Words led by the marks for the blanks before them; joined, they spell the marked text."""
    if not text:
        return []
    marked = MARK + text.replace(" ", MARK)
    if MARK * 2 in marked or marked[-1] == MARK:
        return re.findall(f"{MARK}+[^{MARK}]*", marked)
    return [MARK + w for w in marked[1:].split(MARK)]


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, or the public one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encoded(
    spark: SparkSession, docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", batch_chars: int = 1 << 20
) -> DataFrame:
    """Piece ids of every whole text.

    Returns ``id_col``, ``piece_ids``, ``n_pieces`` and ``restored``: whether
    decoding the ids gives the text again.  Null and empty texts have no
    pieces; a text with a literal ``▁`` comes back with a blank in its place
    and so isn't restored.  Repeated rows give one row each.  Texts are encoded
    about ``batch_chars`` signs at a time, which bounds the memory of a task.
    """
    shared = spark.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, piece_ids array<int>, n_pieces long, restored boolean"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for rows in batches:
            texts = rows.column(1).to_pylist()
            first, size = 0, 0
            for end, text in enumerate(texts, 1):
                size += len(text or "")
                if size < batch_chars and end < len(texts):
                    continue
                ids = [np.frombuffer(found, np.int32) for found in codec.encode_texts(texts[first:end])]
                starts = np.r_[0, np.cumsum([len(i) for i in ids])]
                restored = [codec.decode(i.tolist()) == (t or "") for t, i in zip(texts[first:end], ids)]
                columns = [
                    rows.column(0).slice(first, end - first),
                    pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.concatenate(ids))),
                    pa.array(np.diff(starts), pa.int64()),
                    pa.array(restored, pa.bool_()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "piece_ids", "n_pieces", "restored"])
                first, size = end, 0

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(encode, schema)


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document under the public 32k vocabulary."""
    return encoded(spark, read_table(spark, data_dir, "documents"), read_model(model_path))
