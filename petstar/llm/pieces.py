"""SentencePiece ids of whole texts, and texts from ids, with a BPE piece file.

No piece reaches across the space before a word, so a text's ids are those of
its words in a row, each with the spaces before it. Inside a word, the two
neighbours that form the best-scored piece join first. A task works each
distinct word out once. Characters without a piece become one id per byte, so
every text comes back from its ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Words in each of the two parts of a Python worker's memory: about 200 bytes a word.
REMEMBERED_WORDS = 200_000
_SPACE = "▁"
_WORD = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")


class Pieces:
    """The piece table of a model file."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self._bytes = {int(n[3:5], 16): i for i, n in enumerate(self.names) if model.is_byte(i)}
        values = {i: bytes([value]) for value, i in self._bytes.items()}
        self._texts = [values.get(i) or n.replace(_SPACE, " ").encode() for i, n in enumerate(self.names)]
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        self._ids = {name: i for i, name in enumerate(self.names) if not special(i)}
        self._ranks = {name: -model.get_score(i) for name, i in self._ids.items()}
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; an empty one has none."""
        if not text:
            return np.zeros(0, dtype=np.int32)
        found = []
        for word in _WORD.findall(_SPACE + text.replace(" ", _SPACE)):
            found.append(self._recent.get(word) or self._remember(word))
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def _remember(self, word: str) -> bytes:
        """The ids of a word that was not met lately. Words met again stay in memory, others leave it in time."""
        if len(self._recent) >= REMEMBERED_WORDS:
            self._older, self._recent = self._recent, {}
        ids = self._older.get(word) or np.array(self._word(word), dtype=np.int32).tobytes()
        self._recent[word] = ids
        return ids

    def _word(self, word: str) -> list[int]:
        ranks, parts, count = self._ranks, list(word), len(word)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        pairs = [(ranks[p], i, p) for i, p in enumerate(map(str.__add__, parts, parts[1:])) if p in ranks]
        heapify(pairs)
        while pairs:
            _, i, joined = heappop(pairs)
            j = after[i]
            # A pair is stale once either side has joined another piece.
            if not parts[i] or j >= count or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j] = joined, ""
            after[i] = k = after[j]
            if k < count:
                before[k] = i
                if (piece := joined + parts[k]) in ranks:
                    heappush(pairs, (ranks[piece], i, piece))
            if (h := before[i]) >= 0 and (piece := parts[h] + joined) in ranks:
                heappush(pairs, (ranks[piece], h, piece))
        found = []
        for part in filter(None, parts):
            own = self._ids.get(part)
            found += [own] if own is not None else [self._bytes[b] for b in part.encode()]
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids."""
        return b"".join(map(self._texts.__getitem__, ids.tolist())).decode(errors="replace")[1:]


@lru_cache(maxsize=2)
def piece_table(path: str) -> Pieces:
    """The worker's piece table for a model file."""
    return Pieces(path)


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids) for each row of ``docs``: the piece ids of its whole text, none for null and empty texts."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = [table.encode(text or "") for text in part.column("text").to_pylist()]
                bounds = pa.array(np.cumsum([0, *map(len, ids)]), type=pa.int32())
                lists = pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, text) for each row of ``encoded`` (doc_id, ids); null ids give an empty text.

    The piece file's own space mark (U+2581) in a text comes back as a space.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model)
        for batch in batches:
            texts = [table.decode(x.values.to_numpy()) if x.is_valid else "" for x in batch.column("ids")]
            yield batch.append_column("text", pa.array(texts, type=pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
