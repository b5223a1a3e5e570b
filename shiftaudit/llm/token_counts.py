"""Numbers of greedy longest-match word pieces, in one pass over each word.

The vocabulary is a trie.  Where a text leaves the trie, the failure link of
the node leads to the node of what remains after the longest pieces are taken
off, and the number of pieces taken off is stored with the link.  So a word is
counted in linear time and no piece is ever built.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Words whose counts a task keeps; beyond that it starts afresh.
KEPT_WORDS = 500_000


class PieceCounter(dict):
    """word -> number of its pieces, found on first use.  ``pieces`` are byte strings.

    A word that the pieces can't spell counts as one unknown token.
    """

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        self.children, ends, letters, depth_first = {}, {0: False}, {0: []}, deque([0])
        for piece in pieces:
            node = 0
            for byte in piece:
                after = self.children.get(node << 8 | byte)
                if after is None:
                    after = self.children[node << 8 | byte] = len(ends)
                    ends[after] = False
                    letters[node].append(byte)
                    letters[after] = []
                node = after
            if node:
                ends[node] = True
        self.link, self.popped = [None] * len(ends), [0] * len(ends)
        while depth_first:
            parent = depth_first.popleft()
            for byte in letters[parent]:
                node = self.children[parent << 8 | byte]
                depth_first.append(node)
                if ends[node]:
                    self.link[node], self.popped[node] = 0, 1
                    continue
                at, popped = self.link[parent], self.popped[parent]
                while at is not None and at << 8 | byte not in self.children:
                    popped += self.popped[at]
                    at = self.link[at]
                if at is not None:
                    self.link[node], self.popped[node] = self.children[at << 8 | byte], popped

    def __reduce__(self):
        return _restored, (self.children, self.link, self.popped)

    def __missing__(self, word: bytes) -> int:
        children, link, popped = self.children, self.link, self.popped
        node = count = 0
        for byte in word:
            while (after := children.get(node << 8 | byte)) is None:
                count += popped[node]
                node = link[node]
                if node is None:
                    break
            if after is None:
                break
            node = after
        while node:
            count += popped[node]
            node = link[node]
        if node is None:
            count = 1
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = count
        return count


def _restored(children, link, popped) -> PieceCounter:
    counter = PieceCounter(())
    counter.children, counter.link, counter.popped = children, link, popped
    return counter


def byte_pieces(vocabulary_file: str) -> list[bytes]:
    """The pieces of a byte-level vocabulary, whose file writes each byte as a printable character."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    with open(vocabulary_file, encoding="utf-8") as file:
        tokens = json.load(file)["model"]["vocab"]
    return [bytes(shown[c] for c in token) for token in tokens if all(c in shown for c in token)]


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """``doc_id, text`` -> ``doc_id, n_words, n_tokens``, one row per input row.

    A word is a run of characters other than ASCII white space, and is matched
    with one space before it.  A null or empty text has no words and no tokens.
    Other columns are ignored.
    """
    counter = PieceCounter(pieces)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text"):
                split = (text.as_py() or "").encode().split()
                words.append(len(split))
                tokens.append(sum(map(counter.__getitem__, [b" " + w for w in split])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                             ["doc_id", "n_words", "n_tokens"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(rows, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"), byte_pieces(vocabulary))
