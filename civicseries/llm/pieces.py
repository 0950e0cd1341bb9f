"""SentencePiece encoding for merge-type (BPE) vocabularies.

Text is cut where no piece can reach across; in each part an agenda of adjacent
symbol pairs, ordered by score and then position, is worked off until no pair is a
piece.  Short parts recur, so workers remember them.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicseries.llm.text import landed_documents, texts

#: The vocabulary used by default.
MODEL = "piece_bpe_32k.model"
SPACE = "▁"
PART = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: Parts that a worker remembers; it starts afresh when they are reached.
REMEMBERED = 400_000
#: Longest part whose agenda is a list: looking through it costs less than a heap.  Longer ones are not remembered.
SHORT = 48
#: Score of a pair that is no piece.
NEVER = float("inf")


class Encoder:
    """Encodes and decodes with the vocabulary of a serialised merge-type model."""

    def __init__(self, model: bytes) -> None:
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i) for i in ids]
        names = sp.id_to_piece(list(ids))
        self.ids = {names[i]: i for i in ids if not special[i]}
        self.scores = {names[i]: -sp.get_score(i) for i in ids if not special[i]}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.last = array("i", [sp.eos_id()]).tobytes()
        self.remembered: dict[str, bytes] = {}
        if not all(map(sp.is_byte, self.bytes)) or sp.normalize(" a  ﬁ ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}ﬁ{SPACE}":
            raise ValueError("the model must have byte pieces, a leading space and no other normalisation")
        if any(SPACE in name.lstrip(SPACE) or "\n" in name for name in self.ids):
            raise ValueError("a piece reaches across a word start or a line end")

    def part(self, text: str) -> bytes:
        """Packed ids of one part: merges the best-scored adjacent pair, leftmost first, until none is left."""
        out: list[int] = []
        for s in (self.merged if len(text) <= SHORT else self.merged_long)(text):
            out += (self.ids[s],) if s in self.ids else (self.bytes[b] for b in s.encode())
        return array("i", out).tobytes()

    def merged(self, text: str) -> list[str]:
        """Symbols of a short part; the agenda is a list with one score for each adjacent pair."""
        score, symbols = self.scores.get, list(text)
        agenda = [score(text[i:i + 2], NEVER) for i in range(len(text) - 1)]
        while agenda and (best := min(agenda)) < NEVER:
            i = agenda.index(best)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = score(symbols[i] + symbols[i + 1], NEVER)
            if i:
                agenda[i - 1] = score(symbols[i - 1] + symbols[i], NEVER)
        return symbols

    def merged_long(self, text: str) -> list[str]:
        """The same for a part of any length, in about linear time; the agenda is a heap."""
        scores, n = self.scores, len(text)
        symbols: list[str] = list(text)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(scores[pair], i, pair) for i in range(n - 1) if (pair := text[i:i + 2]) in scores]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            # Either symbol may have been merged into another since the pair was noted.
            if j >= n or not symbols[i] or symbols[i] + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (new := pair + symbols[k]) in scores:
                    heappush(agenda, (scores[new], i, new))
            if (h := before[i]) >= 0 and (new := symbols[h] + pair) in scores:
                heappush(agenda, (scores[new], h, new))
        return [s for s in symbols if s]

    def packed(self, text: str) -> bytes:
        """Ids of a whole text as packed 32-bit integers, the end id last; an empty text has the end id only."""
        known, parts = self.remembered, PART.findall(SPACE + text.replace(" ", SPACE)) if text else []
        try:
            found = [known[p] for p in parts]
        except KeyError:
            if len(known) > REMEMBERED:
                known.clear()
            found = []
            for p in parts:
                if (ids := known.get(p)) is None:
                    ids = self.part(p)
                    if len(p) <= SHORT:
                        known[p] = ids
                found.append(ids)
        return b"".join(found) + self.last

    def encode(self, text: str) -> list[int]:
        return array("i", self.packed(text)).tolist()

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


def read_model(spark: SparkSession, path: str) -> bytes:
    """A model file as bytes, which travel with the tasks: executors need not have the file."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id and token ``ids`` of every row, the end id last; null texts count as empty."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(model)
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "ids": [np.frombuffer(encoder.packed(t), dtype=np.int32) for t in b["text"]]})

    slim = texts(docs)
    return slim.mapInPandas(run, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def encoding_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Number and digest of each row's ids, and the digest of the text they decode to.

    Ids are digested as decimals joined by a space.  Computed where the ids are made,
    so they are not sent back.  Repeated rows give repeated results, an empty table none.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(model)
        decimal = [str(i) for i in range(encoder.library.get_piece_size())]

        def one(text: str) -> tuple[int, str, str]:
            ids = encoder.encode(text)
            return (len(ids), hashlib.sha256(" ".join([decimal[i] for i in ids]).encode()).hexdigest(),
                    hashlib.sha256(encoder.decode(ids).encode()).hexdigest())

        for b in batches:
            made = pd.DataFrame([one(t) for t in b["text"]], columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            made.insert(0, "doc_id", b["doc_id"].array)
            yield made

    slim = texts(docs)
    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInPandas(run, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of the encoding of every landed document; the model defaults to the one in ``TOKENIZER_DIR``."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return encoding_digests(landed_documents(spark, data_dir), read_model(spark, path))
