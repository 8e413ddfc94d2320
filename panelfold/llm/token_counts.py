"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character of a marked word, and dynamic programming carries the best score
and its number of pieces.  Ties go to the longer last piece, as in the
``tokenizers`` library's unigram model.  Each distinct marked word of a task
is counted once, since no piece crosses a white-space marker.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from panelfold.llm.sentencepieces import MARK, marked_words
from panelfold.llm.words import text_slices

UNKNOWN_PENALTY = 10.0


def pieces_of(model: bytes) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file's content, in order of their ids."""
    processor = SentencePieceProcessor(model_proto=model)
    return [(processor.id_to_piece(i), processor.get_score(i)) for i in range(processor.vocab_size())]


class PieceCounter:
    """Counts the pieces of texts; the words it remembers are bounded by ``max_words``."""

    def __init__(self, pieces: Sequence[tuple[str, float]], max_words: int = 500_000, max_chars: int = 64):
        names = {piece for piece, _ in pieces}
        if not names.issuperset(f"<0x{b:02X}>" for b in range(256)):
            raise ValueError("the vocabulary lacks byte pieces, which stand for unknown characters")
        if any(MARK in piece.lstrip(MARK) for piece in names):
            raise ValueError("a piece of the vocabulary crosses a white-space marker")
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.max_words, self.max_chars = max_words, max_chars
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        scores, counts = [0.0], [0]
        matches = self.automaton.iter(word)
        end, found = next(matches, (len(word), None))
        for at, char in enumerate(word):
            best = None
            single = False
            pieces = 0
            while end == at:  # longest first
                length, score = found
                score += scores[at + 1 - length]
                if best is None or score > best:
                    best, pieces = score, counts[at + 1 - length] + 1
                single = length == 1
                end, found = next(matches, (len(word), None))
            if not single:
                score = scores[at] + self.unknown
                if best is None or score > best:
                    best, pieces = score, counts[at] + len(char.encode())
            scores.append(best)
            counts.append(pieces)
        return counts[-1]

    def count(self, text: str) -> int:
        if not text:
            return 0
        words = marked_words(text)
        if len(self.known) > self.max_words:
            self.known = {}
        known, total = self.known, 0
        for word in words:
            n = known.get(word)
            if n is None:
                n = self.count_word(MARK + word)
                if len(word) <= self.max_chars:
                    known[word] = n
            total += n
        return total


def count_tokens(df: DataFrame, pieces: Sequence[tuple[str, float]], text: str = "text") -> DataFrame:
    """Adds ``n_tokens``, the number of tokens of each whole text; a column of that name is replaced.

    ``pieces`` are the vocabulary's pieces with their scores, byte pieces
    included.  Null and empty texts have no tokens.  Words are scored apart
    from each other, which is exact for integer scores; with others, two
    segmentations whose scores differ by less than a rounding error may swap.
    """

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(pieces)
        for batch in batches:
            yield pa.array([counter.count(t) for part in text_slices(batch) for t in part.to_pylist()], pa.int64())

    return df.withColumn("n_tokens", counted(F.col(text)))
