"""Token ids of text columns with a tokenizer file, each distinct word encoded once.

Many tokenizers cut texts at white space and drop it. For these, a text's ids
are the ids of its words in a row, so a task encodes each word that it meets
once and copies its ids from then on. Others get whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from petstar.llm.words import text_slices

#: Words whose ids a Python worker remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000
SLICE_BYTES = 1 << 23


#: Printable Latin words, for which lower case is the same in every library and composed forms are the only ones.
_LATIN = re.compile("[!-~\u00a1-\u012f\u0131-\u024f]+")
#: The stand-in for each byte in byte-level vocabularies: itself if printable, else the next code point from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_STAND_INS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


def _word_parts(config: dict) -> regex.Pattern | None:
    """The pattern that cuts lower-case words into parts, if that is all the tokenizer does before its merges."""
    try:
        steps, (split, level) = config["normalizer"]["normalizers"], config["pre_tokenizer"]["pretokenizers"]
        plain = (
            [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
            and steps[1]["pattern"] == {"Regex": r"\s+"}
            and (split["type"], split["behavior"], split["invert"]) == ("Split", "Removed", True)
            and (level["type"], level["add_prefix_space"], level["use_regex"]) == ("ByteLevel", False, False)
        )
        return regex.compile(split["pattern"]["Regex"]) if plain else None
    except (KeyError, TypeError, ValueError):
        return None


class Encoder:
    """Encodes text columns with the tokenizer in the file ``path``."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._words: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {}
        config = json.loads(self._tokenizer.to_str())
        self._pattern = _word_parts(config)
        self._marks = regex.compile("|".join(regex.escape(t["content"]) for t in config["added_tokens"]) or r"(?!)")
        parts = self._encode(["It's", "a", "b,", "c"])
        self._by_word = self._encode([" It's a \n\tb,  c "])[0] == b"".join(parts)

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=np.uint32).tobytes() for x in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word; Latin words go straight to the vocabulary's merges, part by part."""
        if self._pattern is None:
            return self._encode(words)
        found: dict[str, bytes] = {}
        parts, merges = self._parts, self._tokenizer.model
        for word in words:
            if _LATIN.fullmatch(word) and not self._marks.search(word):
                own = []
                for part in self._pattern.findall(word.lower()):
                    ids = parts.get(part)
                    if ids is None:
                        tokens = merges.tokenize(part.encode().decode("latin-1").translate(_STAND_INS))
                        ids = parts[part] = np.array([t.id for t in tokens], dtype=np.uint32).tobytes()
                    own.append(ids)
                found[word] = b"".join(own)
        others = [word for word in words if word not in found]
        found.update(zip(others, self._encode(others), strict=True))
        return [found[word] for word in words]

    def slices(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, number of ids per text) for consecutive parts of ``texts``; null counts as empty."""
        for part, _, _ in text_slices(texts, SLICE_BYTES):
            if self._by_word:
                found, places, lengths = self._from_words(part)
                sizes = np.fromiter(map(len, found), dtype=np.int32, count=len(found)) // 4
                own = sizes[places]
                shift = (np.cumsum(sizes) - sizes)[places] - (np.cumsum(own) - own)
                ids = np.frombuffer(b"".join(found), dtype=np.uint32)
                yield ids[np.arange(int(own.sum())) + np.repeat(shift, own)], lengths
            else:
                found = self._encode(part.to_pylist())
                yield np.frombuffer(b"".join(found), dtype=np.uint32), np.array([len(x) // 4 for x in found])

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        if not self._by_word:
            return np.concatenate([np.zeros(0, dtype=np.int64), *(sizes for _, sizes in self.slices(texts))])
        parts = [self._from_words(part)[2] for part, _, _ in text_slices(texts, SLICE_BYTES)]
        return np.concatenate([np.zeros(0, dtype=np.int64), *parts])

    def _from_words(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The ids of each distinct word, the place there of each word, and the number of ids per text."""
        lists = pc.ascii_split_whitespace(texts)
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self._words) > REMEMBERED_WORDS:
            self._words.clear()
            self._parts.clear()
        known = self._words
        new = [w for w in words if w not in known]
        known.update(zip(new, self._encode_words(new), strict=True))
        found = [known[w] for w in words]
        places = coded.indices.to_numpy()
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        ends = np.concatenate([[0], np.cumsum(sizes[places])])
        return found, places, np.diff(ends[np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)


def token_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, length): the number of tokens of each text, 0 for null and empty ones."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(encoder(tokenizer).lengths(batch.column("text")), type=pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], names=["doc_id", "length"])

    return docs.select("doc_id", "text").mapInArrow(lengths, "doc_id long, length long")
