"""Token counts of texts under a unigram piece vocabulary, without tokenizing each occurrence.

A word's token count is that of its likeliest segmentation into pieces.  New distinct words are
visited in the order of a trie: neighbours share a prefix, and the forward scores of that prefix
are computed once.  The count found at a word's end is kept for all its later occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstream.llm.frames import as_text

#: Marks the start of a word in piece vocabularies.
WORD_START = "▁"
#: Words whose counts a task keeps from one group of texts to the next; beyond that it starts afresh,
#: so its memory is bounded by this and by the words of one group.
KEPT_WORDS = 1_000_000


def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probabilities of a vocabulary's pieces, taken from their rank by Zipf's law.

    The order of pieces in the file is their order of frequency.  Control and byte pieces are left
    out; characters that no piece covers are counted as their bytes.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    kept = [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(kept) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(kept, 1)}


class TokenCounter:
    """Counts the tokens of words and keeps what it has counted."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.byte_score = min(scores.values(), default=0.0) - 10.0
        self.counts: dict[str, int] = {}
        # What pieces end in: once the letters before a place are none of these, no longer piece ends there.
        self.endings = {piece[k:] for piece in scores for k in range(len(piece))}

    def learn(self, words: set[str]) -> None:
        """Count new words, in trie order.

        ``best[k]`` is the best score of the first ``k`` characters and ``tokens[k]`` its number of
        pieces; a word keeps both for the prefix that it shares with the word before it.
        """
        before, best, tokens = "", [0.0], [0]
        get, endings = self.scores.get, self.endings
        for word in sorted(words):
            path = WORD_START + word
            shared = 0
            for a, b in zip(before, path):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(path) + 1):
                n_bytes = len(path[end - 1].encode("utf-8", "surrogatepass"))
                top, count = best[end - 1] + n_bytes * self.byte_score, tokens[end - 1] + n_bytes
                first = end - 1
                while first >= 0 and path[first:end] in endings:
                    first -= 1
                for start in range(first + 1, end):
                    score = get(path[start:end])
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            before = path
            self.counts[word] = tokens[-1]

    def count(self, texts: list[str]) -> list[tuple[int, int]]:
        """``(words, tokens)`` of each text; words lie between white space."""
        split = [text.split() for text in texts]
        distinct = set().union(*split)
        new = distinct - self.counts.keys()
        if len(self.counts) + len(new) > KEPT_WORDS:
            self.counts.clear()
            new = distinct
        self.learn(new)
        return [(len(words), sum(map(self.counts.__getitem__, words))) for words in split]


def count_tokens(docs: DataFrame, scores: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_tokens)`` per row; null and empty texts have no tokens."""

    @F.pandas_udf("n_words long, n_tokens long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(scores)
        for texts in batches:
            found = [pair for at in range(0, len(texts), 256) for pair in counter.count(texts.iloc[at : at + 256].tolist())]
            yield pd.DataFrame(found, columns=["n_words", "n_tokens"], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), count(as_text(text_col)).alias("found")).select("id", "found.*")
