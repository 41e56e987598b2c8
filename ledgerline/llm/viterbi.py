"""Token counts under a unigram vocabulary, without building the tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

REMEMBERED = 700_000
SPACE = "▁"
AFTER_WORD = re.compile("(?<=[^ ]) ")


class UnigramCounter:
    """Counts the pieces of a text's best segmentation.

    ``pieces`` maps each piece to its score.  An Aho-Corasick automaton lists all pieces that end
    at each character, longest first; per character the best score and its number of pieces are
    kept, nothing else.  As in the tokenizer, an equal score never replaces an earlier, that is
    longer, piece; a character that is no piece costs ten more than the worst piece and is written
    as its UTF-8 bytes.  Spaces become the word mark that starts a word, and text begins with one.
    A text is parted only where a word ends, so a run of spaces may match pieces of several marks.
    """

    def __init__(self, pieces: dict[str, float]):
        self.found = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.found.add_word(piece, (len(piece), score))
        if pieces:
            self.found.make_automaton()
        self.unknown = min(pieces.values(), default=0.0) - 10
        self.known: dict[str, int] = {}

    def _word(self, word: str) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        if len(self.found):
            for last, piece in self.found.iter(word):
                ending[last].append(piece)
        scores, counts = [0.0], [0]
        for at, pieces in enumerate(ending):
            best, count = float("-inf"), 0
            for size, score in pieces:
                if (total := scores[at + 1 - size] + score) > best:
                    best, count = total, counts[at + 1 - size] + 1
            if (not pieces or pieces[-1][0] > 1) and (total := scores[at] + self.unknown) > best:
                best, count = total, counts[at] + len(word[at].encode())
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def count(self, text: str | None) -> int:
        """Pieces of one text; 0 for a null or empty one."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        words = AFTER_WORD.split(text.removeprefix(" ")) if "  " in text else text.removeprefix(" ").split(" ")
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            for word in words:
                if word not in self.known:
                    self.known[word] = self._word(SPACE + word.replace(" ", SPACE))
            found = list(map(self.known.get, words))
        return sum(found)


def read_pieces(path: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece file, without its control, unknown and byte pieces."""
    model = SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


@lru_cache(maxsize=2)
def unigram_counter(path: str) -> UnigramCounter:
    """The process's counter for a file, so that tasks run by one worker share the words it has seen."""
    return UnigramCounter(read_pieces(path))


def token_counts(docs: DataFrame, pieces: str) -> DataFrame:
    """``(doc_id, n_tokens)`` for every row of ``docs(doc_id, text)`` under the SentencePiece file ``pieces``.

    Null and empty texts have no tokens.  Rows with null or repeated ids are counted like any others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = unigram_counter(pieces).count
        for batch in batches:
            counts = pa.array([count(text.as_py()) for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long")
