"""SentencePiece encoding and decoding with a table of distinct words.

In most vocabularies a piece holds the white-space marker only at its
beginning.  A text then falls into marked words (markers and the characters
up to the next one) that are segmented independently, so each distinct
marked word is segmented once and its ids are joined back by position.
"""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from panelfold.llm.words import text_slices

MARK = "▁"
_MARKED_WORD = re.compile(f"{MARK}({MARK}*[^{MARK}]*)")


def marked_words(text: str) -> list[str]:
    """The marked words of a text, each without its first marker."""
    if "  " in text or MARK in text or text[0] == " " or text[-1] == " ":
        return _MARKED_WORD.findall(MARK + text.replace(" ", MARK))
    return text.split(" ")


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes() if sys.byteorder == "little" else np.array(ids, "<u4").tobytes()


class WordTable:
    """Ids of the marked words seen so far, packed.

    The table is emptied when it holds ``max_words``, and words longer than
    ``max_chars`` are never kept, so its memory is bounded.
    """

    def __init__(self, model: bytes, max_words: int = 500_000, max_chars: int = 64):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.max_words, self.max_chars = max_words, max_chars
        pieces = (self.processor.id_to_piece(i) for i in range(self.processor.vocab_size()))
        self.splits = not any(MARK in piece.lstrip(MARK) for piece in pieces)
        self.marker = packed([self.processor.piece_to_id(MARK)])
        self.ids: dict[str, bytes] = {}

    def _segment(self, words: list[str]) -> list[bytes]:
        # The library puts the first marker before every text that isn't empty.
        found = [packed(ids) for ids in self.processor.encode(words, num_threads=1)]
        return [ids if word else self.marker for word, ids in zip(words, found)]

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if not self.splits:
            return packed(self.processor.encode(text))
        words = marked_words(text)
        new = list(set(words).difference(self.ids))
        if len(self.ids) + len(new) > self.max_words:
            self.ids = {}
            new = list(set(words))
        found = dict(zip(new, self._segment(new)))
        long = {w: found.pop(w) for w in new if len(w) > self.max_chars}
        self.ids.update(found)
        if long:
            return b"".join([long[w] if w in long else self.ids[w] for w in words])
        return b"".join(map(self.ids.__getitem__, words))


def encode_and_decode(df: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Adds ``ids`` and ``decoded`` to every row; columns of those names are replaced.

    ``ids`` packs the begin id, the ids of the whole text and the end id as
    little-endian unsigned 32-bit integers; ``decoded`` is the text the
    library decodes them to.  ``model`` is the content of a model file.  A
    null text is encoded as an empty one: begin and end id only.
    """

    @F.arrow_udf("struct<ids:binary,decoded:string>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(model)
        processor = table.processor
        begin, end = (packed([i]) for i in (processor.bos_id(), processor.eos_id()))
        for batch in batches:
            ids: list[pa.Array] = []
            texts: list[pa.Array] = []
            for part in text_slices(batch):
                coded_texts = [begin + table.encode(t) + end for t in part.to_pylist()]
                ids.append(pa.array(coded_texts, pa.binary()))
                texts.append(pa.array([processor.decode(np.frombuffer(c, "<u4").tolist()) for c in coded_texts], pa.string()))
            yield pa.StructArray.from_arrays(
                [pa.concat_arrays(ids or [pa.array([], pa.binary())]), pa.concat_arrays(texts or [pa.array([], pa.string())])],
                ["ids", "decoded"],
            )

    found = df.withColumn("_coded", coded(F.col(text)))
    return found.withColumns({"ids": F.col("_coded.ids"), "decoded": F.col("_coded.decoded")}).drop("_coded")
