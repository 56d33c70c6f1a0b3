"""Byte-pair encoding by a tokenization automaton.

States are tokens and arcs carry tokens. Before any merge, every symbol follows every other. Each
merge (x, y) -> z then adds a gadget: arcs labelled z, and a cut that stops y from following x. What
stays is deterministic: a word has exactly one path, and its arc labels are the encoding. A cut
between two tokens depends only on the tokens along their facing edges, so it is worked out when a
text first needs it and then kept.

Which tokens can end at a place of a word is compiled in advance, into a transition table over bytes:
each byte read leads to the longest token that ends there, and each token to the next shorter one.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgrid.llm.common import few_texts, table

#: Encoded words and worked-out arcs that a task keeps. Of a full table of words, those used again stay.
CACHED_WORDS = 200_000
CACHED_ARCS = 250_000
NEVER = 1 << 60
MARKED = 256


def byte_symbols() -> list[str]:
    """A printable character for each byte: itself where printable Latin-1, else from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Automaton:
    """Encoder and decoder for a tokenizer file with byte symbols and a word-end mark."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        self.labels = {i: t for t, i in self.ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels |= {i: t for t, i in self.special.items()}
        self.skip_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split)
        self.symbols = byte_symbols()
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.born: dict[int, int] = {}
        for r, (x, y) in enumerate(model["merges"]):
            pair, made = (self.ids[x], self.ids[y]), self.ids[x + y]
            self.rank[pair] = r
            if made not in self.parts:
                self.parts[made], self.born[made] = pair, r
        marked = {s + self.end for s in self.symbols}
        self._compile({t: i for t, i in self.ids.items() if i in self.parts or len(t) == 1 or t in marked})
        self.arcs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _compile(self, tokens: dict[str, int]) -> None:
        """Transitions over bytes; a word's last byte is a symbol of its own, MARKED higher.

        `moves` leads from a node (what was read, as far as it begins a token) to the next one, and `back`
        to its longest proper end that is a node too. `longest` is the longest token ending at a node, and
        `shorter` the next one within a token.
        """
        byte = {s: b for b, s in enumerate(self.symbols)}
        self.moves, self.back, ends, self.size = {}, [0], [-1], {}
        at: dict[int, int] = {}
        for text, token in tokens.items():
            body = text.removesuffix(self.end) if self.end else text
            read = [byte[c] for c in body]
            if self.end and len(body) < len(text):
                read[-1] += MARKED
            node = 0
            for symbol in read:
                key = node << 9 | symbol
                if key not in self.moves:
                    self.moves[key] = len(ends)
                    ends.append(-1)
                node = self.moves[key]
            ends[node], at[token], self.size[token] = token, node, len(read)
        self.back, self.longest = [0] * len(ends), ends
        level = [(node, key >> 9, key & 511) for key, node in self.moves.items()]
        children: dict[int, list[tuple[int, int]]] = {}
        for node, parent, symbol in level:
            children.setdefault(parent, []).append((symbol, node))
        queue = [0]
        own = list(ends)
        for parent in queue:
            for symbol, node in children.get(parent, ()):
                self.back[node] = self._move(self.back[parent], symbol) if parent else 0
                if own[node] < 0:
                    self.longest[node] = self.longest[self.back[node]]
                queue.append(node)
        self.shorter = {token: self.longest[self.back[node]] for token, node in at.items()}

    def _move(self, node: int, symbol: int) -> int:
        while (to := self.moves.get(node << 9 | symbol)) is None and node:
            node = self.back[node]
        return to or 0

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens on one edge of a token, with the merge that ends each."""
        out, until = [(token, NEVER)], NEVER
        while token in self.parts:
            until, token = self.born[token], self.parts[token][side]
            out.append((token, until))
        return out

    def follows(self, left: int, right: int) -> bool:
        """Whether an arc `right` leaves state `left`: no merge gadget has cut it."""
        known = self.arcs.get(left << 32 | right)
        if known is None:
            facing = self._edge(right, 0)
            known = not any(
                r < x_until and r <= y_until
                for x, x_until in self._edge(left, 1)
                for y, y_until in facing
                if (r := self.rank.get((x, y))) is not None
            )
            if len(self.arcs) >= CACHED_ARCS:
                self.arcs.clear()
            self.arcs[left << 32 | right] = known
        return known

    def word(self, piece: str) -> bytes:
        """Arc labels, as 32-bit numbers, of the one path that spells a pre-split word."""
        known = self.earlier.get(piece) or self._path(piece)
        if len(self.words) >= CACHED_WORDS:
            self.earlier, self.words = self.words, {}
        self.words[piece] = known
        return known

    def _path(self, piece: str) -> bytes:
        read = list(piece.encode())
        if self.end:
            read[-1] += MARKED
        moves, back, arcs, node, last = self.moves, self.back, self.arcs, 0, [0]
        for stop, symbol in enumerate(read, 1):
            while (to := moves.get(node << 9 | symbol)) is None and node:
                node = back[node]
            node = to or 0
            token = self.longest[node]
            # The last token of what was read so far: the longest that follows the one before it.
            while start := stop - self.size[token]:
                follows = arcs.get(last[start] << 32 | token)
                if follows or (follows is None and self.follows(last[start], token)):
                    break
                token = self.shorter[token]
            last.append(token)
        out, at = [], len(read)
        while at:
            out.append(last[at])
            at -= self.size[last[at]]
        return np.array(out[::-1], "<u4").tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; null is empty."""
        out: list[bytes] = []
        for part in self.skip_special.split(text or "") if self.skip_special else [text or ""]:
            if part in self.special:
                out.append(np.array([self.special[part]], "<u4").tobytes())
                continue
            part = unicodedata.normalize("NFC", part)
            part = part.lower() if "Σ" not in part else "".join(map(str.lower, part))
            out += [self.words.get(piece) or self.word(piece) for piece in self.pieces.findall(part)]
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids) -> str:
        """Labels of the arcs, joined by spaces, as a tokenizer file without a decoder has it."""
        return " ".join(map(self.labels.__getitem__, np.asarray(ids, np.int64).tolist()))


def _automaton(name: str) -> Automaton:
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return Automaton(json.load(f))


def _per_batch(name: str, work):
    """Work on few texts at a time, with an automaton that goes when the task ends.

    Python workers outlive their tasks. One that kept the automaton and its words would hold them
    beside whatever the next steps need.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = None
        for b in few_texts(batches):
            automaton = automaton or _automaton(name)
            yield work(automaton, b)

    return run


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ids (array of int) for each row of docs; null and empty texts have no ids."""
    docs.sparkSession.sparkContext.addFile(tokenizer)
    work = lambda a, b: pa.RecordBatch.from_arrays(
        [b["doc_id"], pa.array([a.encode(t).astype(np.int32) for t in b["text"].to_pylist()], pa.list_(pa.int32()))], ["doc_id", "ids"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_per_batch(os.path.basename(tokenizer), work), "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds decoded, the text that the ids spell, to rows of (doc_id, ids)."""
    encoded.sparkSession.sparkContext.addFile(tokenizer)
    work = lambda a, b: pa.RecordBatch.from_arrays(
        [b["doc_id"], b["ids"], pa.array([a.decode(i.values) for i in b["ids"]], pa.string())], ["doc_id", "ids", "decoded"])
    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("ids").cast("array<int>").alias("ids")).mapInArrow(
        _per_batch(os.path.basename(tokenizer), work), "doc_id long, ids array<int>, decoded string")


def _digested(automaton: Automaton, b: pa.RecordBatch) -> pa.RecordBatch:
    """Digests of one text after the other, so that neither ids nor decoded texts pile up."""
    n_tokens, spelled, decoded = [], [], []
    for text in b["text"].to_pylist():
        ids = automaton.encode(text)
        n_tokens.append(len(ids))
        spelled.append(hashlib.sha256(ids.tobytes()).hexdigest())
        decoded.append(hashlib.sha256(automaton.decode(ids).encode()).hexdigest())
    return pa.RecordBatch.from_arrays(
        [b["doc_id"], pa.array(n_tokens, pa.int64()), pa.array(spelled, pa.string()), pa.array(decoded, pa.string())],
        ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_tokens and SHA-256 digests of the ids and of the text decoded from them."""
    docs.sparkSession.sparkContext.addFile(tokenizer)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _per_batch(os.path.basename(tokenizer), _digested), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip of the documents table through the word-end vocabulary in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(table(spark, folder, "documents").withColumn("doc_id", F.col("doc_id").cast("long")), path)
