"""How the tokens of two tokenizers overlap, over a whole corpus.

Tokenizer A is a byte-level vocabulary, B a SentencePiece file. Both report
which part of a text a token covers. These spans give most of the places where
tokens end; inside a character that is split over several tokens, the tokens'
own bytes do. Places where tokens of both end cut a text into groups.

Tokens of either kind never reach across the place before a single space, so a
text's alignment is that of its words in a row. A task aligns the words that are
new to it in one go, as a text of their own, and remembers them. If a piece does
reach across such a place, whole texts are aligned.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.llm.scratch import stored

#: A Python worker remembers the last words that it met: at least so many, at most twice as many, and none over LONG_WORD.
REMEMBERED_WORDS = 250_000
LONG_WORD = 64
TEXTS_AT_ONCE = 500
#: New words that are aligned in one go.
WORDS_AT_ONCE = 2_000
#: Words of a text that are joined at a time.
PART_WORDS = 50_000
#: Pairs of ids, of some 25 bytes each, that are sent to every task at most.
SENT_PAIRS = 3_000_000
_SPACE = "▁"
_ODD_SPACES = re.compile(r"\s | \s|^\s|\s$")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<struct<pair:long,links:long>>"
)
#: Groups as text, each with a semicolon, links as packed pairs, and the number of tokens of A + that of B * 2**32; or nothing.
Aligned = tuple[str, bytes, int] | tuple[()]
_PAIR = pa.struct([("pair", pa.int64()), ("links", pa.int64())])


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones for themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns texts between the byte-level tokenizer file ``path_a`` and the SentencePiece file ``path_b``."""

    def __init__(self, path_a: str, path_b: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a, self._b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self._a.encode_special_tokens = True
        letters = byte_of_letter()
        tokens = self._a.get_vocab(with_added_tokens=False)
        pieces = [self._b.id_to_piece(i).replace(_SPACE, " ") for i in range(self._b.get_piece_size())]
        self._side_a = _Side({i: bytes(letters[c] for c in token) for token, i in tokens.items()}, "|")
        self._side_b = _Side({i: bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.encode() for i, p in enumerate(pieces)}, ";")
        # The pattern of byte-level tokenizers cuts texts before single spaces; of the pieces, each must keep to that.
        step = json.loads(self._a.to_str())["pre_tokenizer"] or {}
        self._by_word = step.get("type") == "ByteLevel" and step["use_regex"] and not any(re.search(r"\S ", p) for p in pieces)
        self._known: dict[str, Aligned] = {}
        self._older: dict[str, Aligned] = {}

    def aligned(self, texts: list[str]) -> Iterator[list[Aligned]]:
        """For each text, the alignments of its words in a row; one is empty if its tokens don't give back its bytes."""
        if not self._by_word:
            yield from ([self._align([text])[0]] for text in texts)
            return
        if len(self._known) > REMEMBERED_WORDS:
            self._known, self._older = {}, self._known
        known, older = self._known, self._older
        cut = [_BETWEEN_WORDS.split(text) if _ODD_SPACES.search(text) else text.split(" ") for text in texts]
        # Only a text's first and last word can have outer spaces; these are aligned alone.
        outer = {word for words in cut for word in (words[0], words[-1]) if word != word.strip() or not word}
        new = set().union(*cut).difference(known, outer)
        known.update((word, older[word]) for word in new if word in older)
        plain = list(new.difference(known))
        found = {word: self._align([word])[0] for word in outer}
        for first in range(0, len(plain), WORDS_AT_ONCE):
            part = plain[first : first + WORDS_AT_ONCE]
            found.update(zip(part, self._align(part), strict=True))
        for words in cut:
            yield [found[word] if word in found else known[word] for word in words]
        known.update((word, own) for word, own in found.items() if len(word) <= LONG_WORD)

    def _align(self, words: list[str]) -> list[Aligned]:
        """The alignment of each word with a space before it."""
        text = " " + " ".join(words)
        data = text.encode()
        of_a = self._a.encode(text, add_special_tokens=False)
        pieces = self._b.encode(text[1:], return_type="proto").pieces  # B adds the first space itself
        ids_a = np.array(of_a.ids, dtype=np.int64)
        ids_b, begins_b, spans_b = _table(((p.id, p.begin, p.end) for p in pieces), len(pieces), 3)
        if self._side_a.text(ids_a) != data or self._side_b.text(ids_b) != data:
            half = len(words) // 2
            return self._align(words[:half]) + self._align(words[half:]) if half else [()]
        # Spans of A count characters, those of B bytes without the first space.
        letters = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        at = np.concatenate([[0], np.cumsum(1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF))])
        begins_a, spans_a = _table(of_a.offsets, len(ids_a), 2)
        ends_a = self._side_a.ends(ids_a, at[spans_a], spans_a == np.append(begins_a[1:], len(text)))
        ends_b = self._side_b.ends(ids_b, spans_b + 1, spans_b > begins_b)
        word_ends = at[np.cumsum([len(word) + 1 for word in words])]
        return self._linked(ids_a, ends_a, ids_b, ends_b, word_ends)

    def _linked(self, ids_a: np.ndarray, ends_a: np.ndarray, ids_b: np.ndarray, ends_b: np.ndarray, word_ends: np.ndarray) -> list[Aligned]:
        # Between two ends of either kind lies what one token of A shares with one of B.
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        twice = ends[1:] == ends[:-1]
        common, ends = ends[1:][twice], ends[np.append(~twice, True)]
        pairs = ids_a[np.searchsorted(ends_a, ends)] << 32 | ids_b[np.searchsorted(ends_b, ends)]
        packed, link_cuts = pairs.tobytes(), 8 * np.searchsorted(ends, word_ends, side="right")
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        names = self._side_a.names(ids_a, common[group_a] == ends_a) + self._side_b.names(ids_b, common[group_b] == ends_b)
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        names = [names[i] for i in order.tolist()]
        cuts_a, cuts_b = (np.searchsorted(own, word_ends, side="right") for own in (ends_a, ends_b))
        sizes = np.diff(cuts_a, prepend=0) + (np.diff(cuts_b, prepend=0) << 32)
        found, name, link = [], 0, 0
        for next_name, next_link, size in zip((cuts_a + cuts_b).tolist(), link_cuts.tolist(), sizes.tolist()):
            found.append(("".join(names[name:next_name]), packed[link:next_link], size))
            name, link = next_name, next_link
        return found


def _table(rows: Iterable[tuple], count: int, columns: int) -> np.ndarray:
    """The columns of ``count`` rows of numbers."""
    return np.fromiter(chain.from_iterable(rows), dtype=np.int64, count=count * columns).reshape(count, columns).T


class _Side:
    """One tokenizer's tokens: their bytes, and their ids as text with what follows them in a group."""

    def __init__(self, tokens: dict[int, bytes], last: str) -> None:
        self._tokens = tokens
        self._sizes = np.zeros(max(tokens) + 1, dtype=np.int64)
        self._sizes[list(tokens)] = list(map(len, tokens.values()))
        self._names = [f"{i}{mark}" for i in range(len(self._sizes)) for mark in (",", last)]

    def text(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids.tolist()))

    def ends(self, ids: np.ndarray, cuts: np.ndarray, clean: np.ndarray) -> np.ndarray:
        """Where each token ends: at its span's end where that is ``clean``, else by the bytes since the last such place."""
        sizes = np.cumsum(self._sizes[ids])
        last = np.maximum.accumulate(np.where(clean, np.arange(len(ids)), -1))
        return np.where(last < 0, sizes, cuts[last] + sizes - sizes[last])

    def names(self, ids: np.ndarray, ends_group: np.ndarray) -> list[str]:
        return list(map(self._names.__getitem__, (2 * ids + ends_group).tolist()))


@lru_cache(maxsize=2)
def aligner(path_a: str, path_b: str) -> Aligner:
    """The worker's aligner for two tokenizer files."""
    return Aligner(path_a, path_b)


def _summed(parts: list[Aligned]) -> tuple:
    """(n_a, n_b, n_groups, n_links, digest of the groups, pairs, links of each pair) of a text's words."""
    none = np.zeros(0, dtype=np.int64)
    if () in parts:
        return 0, 0, 0, 0, "", none, none
    digest, n_groups, sizes, pairs, links = hashlib.sha256(), 0, 0, none, none
    for first in range(0, len(parts), PART_WORDS):
        groups, packed, tokens = zip(*parts[first : first + PART_WORDS])
        named = "".join(groups)
        digest.update((";" * (first > 0) + named[:-1]).encode())
        n_groups += named.count("|")
        sizes += sum(tokens)
        own, n = np.unique(np.frombuffer(b"".join(packed), dtype=np.int64), return_counts=True)
        if first:
            own, place = np.unique(np.concatenate([pairs, own]), return_inverse=True)
            n = np.bincount(place, np.concatenate([links, n])).astype(np.int64)
        pairs, links = own, n
    return sizes & 0xFFFFFFFF, sizes >> 32, n_groups, int(links.sum()), digest.hexdigest(), pairs, links


def aligned_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its alignment, and how often each pair of ids is linked in it.

    A pair is id A * 2**32 + id B. Texts that are null, empty or not given back
    by the tokens of both have no tokens, an empty digest and no pairs.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = aligner(path_a, path_b)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                texts = part.column("text").to_pylist()
                found = table.aligned([text for text in texts if text])
                *columns, pairs, links = zip(*(_summed(next(found) if text else [()]) for text in texts))
                bounds = pa.array(np.cumsum([0, *map(len, pairs)]), type=pa.int32())
                both = pa.StructArray.from_arrays([np.concatenate(pairs), np.concatenate(links)], fields=list(_PAIR))
                arrays = [part.column("doc_id"), *map(pa.array, columns), pa.ListArray.from_arrays(bounds, both)]
                names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return docs.select("doc_id", "text").mapInArrow(align, _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count, best): how many links of the corpus join the pair's ids, and whether no id A has more with its id B."""
    counts = stored(
        aligned.select(F.inline("pairs")).groupBy("pair").agg(F.sum("links").alias("count")), "pair-counts"
    ).withColumn("id_b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    highest = counts.groupBy("id_b").agg(F.max("count").alias("highest"))
    return counts.join(highest, "id_b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def alignment_report(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Per row of ``docs``, its alignment and how common its links are in the corpus.

    n_best counts the links whose pair is the most frequent one of its id B,
    ties included; count_sum adds up the corpus-wide counts of all links.
    Repeated and null doc_ids keep rows of their own. The table of pairs is
    joined, not collected: Spark sends it to all tasks while it has at most SENT_PAIRS rows.
    """
    aligned = stored(aligned_tokens(docs, path_a, path_b).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = stored(pair_counts(aligned), "best-pairs")
    # Vocabularies link few of all possible pairs, but nothing bounds them: beyond a safe size, both sides are sorted.
    small = counts.count() <= SENT_PAIRS
    totals = (
        aligned.select("row", F.inline("pairs"))
        .join(counts.hint("broadcast" if small else "merge"), "pair")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
            F.sum(F.col("links") * F.col("count")).alias("count_sum"),
        )
    )
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return aligned.join(totals, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256"
    )
