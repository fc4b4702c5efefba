"""Counting greedy word-pieces without building them.

The vocabulary's pieces form a trie. Every node also knows where matching goes
on once no longer piece fits, and how many pieces are complete by then. So each
byte of a word is read once, failures included, and the number of
longest-match-first pieces is a sum of stored counts.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.common import BYTE_LETTERS, text_batches


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a byte-level vocabulary file, without its special tokens and word-end marks."""
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)
    special = {t["content"] for t in vocabulary["added_tokens"]}
    spelled = {chr(letter): chr(byte) for byte, letter in BYTE_LETTERS.items()}
    pieces = {p.removesuffix("</w>") for p in vocabulary["model"]["vocab"] if p not in special}
    table = str.maketrans(spelled)
    return sorted(p.translate(table).encode("latin-1") for p in pieces if p)


class PieceCounter(dict):
    """Number of greedy pieces of each word; remembers the words it has met.

    A byte that no piece covers is a piece of its own.
    """

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        #: Child of a node by ``node << 8 | byte``; node 0 is the root.
        self.child: dict[int, int] = {}
        complete = [False]
        for piece in [*pieces, *(bytes([b]) for b in range(256))]:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in self.child:
                    self.child[key] = len(complete)
                    complete.append(False)
                node = self.child[key]
            complete[node] = True
        self._link(complete)

    def _link(self, complete: list[bool]) -> None:
        """Where matching goes on from each node, and the pieces complete by then."""
        below: dict[int, list[tuple[int, int]]] = {}
        for key, node in self.child.items():
            below.setdefault(key >> 8, []).append((key & 255, node))
        self.onward, self.popped = [0] * len(complete), [0] * len(complete)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in below.get(parent, ()):
                queue.append(node)
                if complete[node]:
                    self.popped[node] = 1
                    continue
                at, pieces = self.onward[parent], self.popped[parent]
                while (at << 8 | byte) not in self.child:
                    pieces += self.popped[at]
                    at = self.onward[at]
                self.onward[node], self.popped[node] = self.child[at << 8 | byte], pieces

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        child, onward, popped = self.child, self.onward, self.popped
        node = pieces = 0
        for byte in word:
            while (node << 8 | byte) not in child:
                pieces += popped[node]
                node = onward[node]
            node = child[node << 8 | byte]
        while node:
            pieces += popped[node]
            node = onward[node]
        self[word] = pieces
        return pieces


def count_pieces(docs: DataFrame, pieces: list[bytes]) -> DataFrame:
    """(doc_id, n_words, n_pieces) for each row of ``docs`` (doc_id, text).

    Words are runs without ASCII white space, with A-Z lower-cased. Null and
    empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch, texts in text_batches(batches):
            words = [t.lower().split() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(w) for w in words], pa.int64()),
                    pa.array([sum(map(counter.__getitem__, w)) for w in words], pa.int64()),
                ],
                ["doc_id", "n_words", "n_pieces"],
            )

    ids = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(ids, "text").mapInArrow(count, "doc_id long, n_words long, n_pieces long")


def document_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many word-pieces each document has, to size a training run before tokenising."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return count_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), pieces)
