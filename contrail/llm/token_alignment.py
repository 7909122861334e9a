"""How two tokenizers cut the same texts, aligned by the bytes that their tokens cover.

Tokens of both tokenizers are sorted by where they start, and a running maximum of their
ends shows where a new group begins: at a token that starts where everything before it has
ended. Within a group, tokens whose bytes overlap are linked. How many documents hold a
link tells which token of one vocabulary stands for which of the other, for example to
carry embeddings over.

Neither vocabulary has an entry with a blank behind a visible character, so a blank between
two visible characters always parts tokens of both. Texts are cut there, and each distinct
piece is encoded and aligned once per worker; a text is the sum of its pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm.common import materialise

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"
MAX_PIECES = 800_000  # distinct pieces that a worker remembers
BLOCK_CHARS = 1 << 20  # text that is aligned at once; a longer text is a block of its own
JOINED = 200  # pieces encoded as one string
COMMON_LINKS = 500_000  # most links that are broadcast, 17 bytes each
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _visible(char: str) -> bool:
    return char != " " and char.isprintable()


def byte_level_alphabet() -> dict[str, int]:
    """Character to byte in byte-level vocabularies: visible Latin-1 characters stand for
    themselves, the other bytes in order for the characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """A byte-level BPE tokenizer (a) and a sentence-piece one (b), which puts a blank before
    each text by itself. ``encode`` gives the ids of both for blank + text."""

    def __init__(self, a_file: bytes, b_file: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_str(a_file.decode())
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_file)
        alphabet = byte_level_alphabet()
        entries = self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(entries.values()) + 1)
        for entry, number in entries.items():
            self.a_bytes[number] = bytes(alphabet.get(c, 32) for c in entry)
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table], np.int64)
                                      for table in (self.a_bytes, self.b_bytes))
        # Every id as text, once for inside a row of ids and once for its end; a first.
        self.texts = [f"{i}{end}" for i in range(len(self.a_bytes)) for end in ",|"] + [
            f"{i}{end}" for i in range(len(self.b_bytes)) for end in ",;"]
        entries = (t.decode("utf-8", "ignore") for t in chain(self.a_bytes, self.b_bytes))
        self.parted_by_blanks = not any(_visible(x) and y == " " for entry in entries
                                        for x, y in zip(entry, entry[1:]))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts``, each with a blank before it, in one row per tokenizer."""
        a = self.a.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)
        b = self.b.encode(texts, num_threads=1)
        return (np.fromiter(chain.from_iterable(e.ids for e in a), np.int64),
                np.fromiter(chain.from_iterable(b), np.int64))

    def covers(self, a: np.ndarray, b: np.ndarray, text: bytes) -> bool:
        return (b"".join(map(self.a_bytes.__getitem__, a.tolist())) == text
                and b"".join(map(self.b_bytes.__getitem__, b.tolist())) == text)


def _expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start`` to ``start + count``, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def align_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Align two rows of tokens that cover the same bytes, given where each token ends.
    Returns the group of each a and each b token, and the links as token numbers."""
    a_starts, b_starts = (np.concatenate([[0], e[:-1]]) for e in (a_ends, b_ends))
    starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    opens = np.concatenate([[True], starts[order][1:] >= reached[:-1]])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens) - 1
    first = np.searchsorted(b_ends, a_starts, "right")
    count = np.searchsorted(b_starts, a_ends, "left") - first
    return (group[:len(a_ends)], group[len(a_ends):],
            np.repeat(np.arange(len(a_ends)), count), _expand(first, count))


class Pieces:
    """Aligned pieces of text. Per piece: its counts, its groups as text, and its links as
    numbers into ``links``, which holds (a id << 32 | b id)."""

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self.words: dict[str, int] = {}  # between blanks; -1: not a piece of its own
        self.others: dict[str, int] = {}
        self.groups: list[str | None] = []  # None: the tokens' bytes are not the text
        self.counts = np.zeros((0, len(COUNTS)), np.int64)
        self.link_starts, self.link_numbers = np.zeros(1, np.int64), np.zeros(0, np.int64)
        self.links, self.link_index = np.zeros(0, np.int64), {}

    def numbers(self, texts: list[str]) -> list[list[int]]:
        """The pieces of each text. New ones are aligned first."""
        if not self.pair.parted_by_blanks:
            return self._look_up([[t] for t in texts])
        parts = [t.split(" ") for t in texts]
        new = list(set(chain.from_iterable(parts)).difference(self.words))
        single = [w for w in new if w and _visible(w[0]) and _visible(w[-1])]
        self.words.update(dict.fromkeys(new, -1))
        self.words.update(zip(single, range(len(self.groups), len(self.groups) + len(single))))
        self._learn(single, joined=JOINED)
        found = [list(map(self.words.__getitem__, p)) for p in parts]
        odd = [i for i, numbers in enumerate(found) if -1 in numbers]
        for i, numbers in zip(odd, self._look_up([self._rejoin(parts[i]) for i in odd])):
            found[i] = numbers
        return found

    @staticmethod
    def _rejoin(words: list[str]) -> list[str]:
        """Put words together again where the blank between them is not between visible
        characters."""
        starts = [i for i, (left, right) in enumerate(zip(words, words[1:]), 1)
                  if left and right and _visible(left[-1]) and _visible(right[0])]
        return [" ".join(words[i:j]) for i, j in zip([0, *starts], [*starts, len(words)])]

    def _look_up(self, texts: list[list[str]]) -> list[list[int]]:
        new = list(set(chain.from_iterable(texts)).difference(self.others))
        self.others.update(zip(new, range(len(self.groups), len(self.groups) + len(new))))
        self._learn(new, joined=1)
        return [list(map(self.others.__getitem__, t)) for t in texts]

    def _learn(self, pieces: list[str], joined: int) -> None:
        for start in range(0, len(pieces), 20_000):
            self._align(pieces[start:start + 20_000], joined)

    def _align(self, pieces: list[str], joined: int) -> None:
        pair, whole = self.pair, "".join(f" {p}" for p in pieces).encode()
        a, b = pair.encode([" ".join(pieces[i:i + joined]) for i in range(0, len(pieces), joined)])
        if not pair.covers(a, b, whole):
            if len(pieces) > 1:
                middle = len(pieces) // 2
                self._align(pieces[:middle], joined)
                self._align(pieces[middle:], joined)
                return
            self._add([None], np.zeros((1, len(COUNTS)), np.int64), a[:0], a[:0], np.zeros(1, int))
            return
        a_ends, b_ends = np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b])
        a_group, b_group, link_a, link_b = align_tokens(a_ends, b_ends)
        piece_ends = np.cumsum([len(p.encode()) + 1 for p in pieces])
        piece = np.searchsorted(piece_ends, a_ends)  # of each a token
        # Write every group as its a ids, then its b ids.
        row = np.concatenate([2 * a_group, 2 * b_group + 1])
        order = np.argsort(row, kind="stable")
        last = np.concatenate([np.diff(row[order]) != 0, [True]]).astype(int)
        texts = [pair.texts[i] for i in
                 (2 * np.concatenate([a, b + len(pair.a_bytes)])[order] + last).tolist()]
        n_a = np.bincount(piece, minlength=len(pieces))
        n_b = np.bincount(np.searchsorted(piece_ends, b_ends), minlength=len(pieces))
        ends = np.cumsum(n_a + n_b).tolist()
        groups = ["".join(texts[i:j])[:-1] for i, j in zip([0, *ends], ends)]
        last_group = np.concatenate([[-1], a_group[np.cumsum(n_a) - 1]])
        n_links = np.bincount(piece[link_a], minlength=len(pieces))
        self._add(groups, np.stack([n_a, n_b, np.diff(last_group), n_links], axis=1),
                  a[link_a], b[link_b], n_links)

    def _add(self, groups, counts, link_a, link_b, n_links) -> None:
        links = link_a << 32 | link_b
        distinct, places = np.unique(links, return_inverse=True)
        before = len(self.link_index)
        numbers = np.array([self.link_index.setdefault(v, len(self.link_index))
                            for v in distinct.tolist()], np.int64)
        self.links = np.concatenate([self.links, distinct[numbers >= before]])
        self.groups += groups
        self.counts = np.concatenate([self.counts, counts])
        self.link_numbers = np.concatenate([self.link_numbers, numbers[places]])
        self.link_starts = np.concatenate([self.link_starts,
                                           self.link_starts[-1] + np.cumsum(n_links)])

    def links_of(self, pieces: np.ndarray) -> np.ndarray:
        """Link numbers of the given pieces, repeats included."""
        starts = self.link_starts[pieces]
        return self.link_numbers[_expand(starts, self.link_starts[pieces + 1] - starts)]


class LinkScores:
    """Looks up the links of pieces among the common ones (``links`` sorted). Per piece:
    how many are their a token's best, the sum of their counts, and how many are rare."""

    def __init__(self, pieces: Pieces, links: np.ndarray, n_docs: np.ndarray, best: np.ndarray):
        self.pieces, self.common = pieces, (links, n_docs, best)
        self.links, self.sums = np.zeros((0, 3), np.int64), np.zeros((0, 3), np.int64)

    def extend(self) -> None:
        """Take in what the pieces have learnt since the last call."""
        keys, n_docs, best = self.common
        new = self.pieces.links[len(self.links):]
        scores = np.zeros((len(new), 3), np.int64)
        at = np.searchsorted(keys, new)
        known = np.flatnonzero(at < len(keys))
        known = known[keys[at[known]] == new[known]]
        scores[:, 2] = 1
        scores[known] = np.stack([best[at[known]], n_docs[at[known]], 0 * known], axis=1)
        self.links = np.concatenate([self.links, scores])
        starts = self.pieces.link_starts[len(self.sums):]
        sums = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(
            self.links[self.pieces.link_numbers[starts[0]:]], axis=0)])
        self.sums = np.concatenate([self.sums, np.diff(sums[starts - starts[0]], axis=0)])


@lru_cache(maxsize=1)
def _pair(a_file: bytes, b_file: bytes) -> TokenizerPair:
    return TokenizerPair(a_file, b_file)


class _Memory:
    """The pieces that a Python worker remembers from one task to the next."""

    pieces: Pieces | None = None

    @classmethod
    def get(cls, files: tuple[bytes, bytes]) -> Pieces:
        pair = _pair(*files)
        kept = cls.pieces
        if kept is None or kept.pair is not pair or len(kept.groups) > MAX_PIECES:
            cls.pieces = Pieces(pair)
        return cls.pieces


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of some rows at a time; a null text is an empty one."""
    for batch in batches:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        start = size = 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= BLOCK_CHARS or i + 1 == len(texts):
                yield batch.column(0).slice(start, i + 1 - start), texts[start:i + 1]
                start, size = i + 1, 0


def _read_files(docs: DataFrame, folder: str | None):
    """Both tokenizer files as a broadcast, about 2 MB; workers need no copy on disk."""
    folder = Path(folder or os.environ["TOKENIZER_DIR"])
    files = (folder / BYTE_BPE).read_bytes(), (folder / PIECE_BPE).read_bytes()
    return docs.sparkSession.sparkContext.broadcast(files)


def count_links(docs: DataFrame, text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Per pair of tokens (``a_id``, ``b_id``) that overlap anywhere: ``n_docs``, how many
    rows hold it linked, and ``best``: whether no other pair of its a token has more."""
    files = _read_files(docs, folder)

    def count(batches):
        pieces, found = None, np.zeros(0, np.int64)

        def counted():
            held = np.flatnonzero(found)
            links = pieces.links[held]
            return pa.RecordBatch.from_arrays(
                [pa.array(links >> 32), pa.array(links & 0xFFFFFFFF), pa.array(found[held])],
                ["a_id", "b_id", "n"])
        for _, texts in _blocks(batches):
            current = _Memory.get(files.value)
            if current is not pieces:
                if pieces is not None:
                    yield counted()
                pieces, found = current, np.zeros(0, np.int64)
            numbers = pieces.numbers(texts)
            found = np.concatenate([found, np.zeros(len(pieces.links) - len(found), np.int64)])
            for text, parts in zip(texts, numbers):
                distinct = set(parts)
                if text and not any(pieces.groups[p] is None for p in distinct):
                    found[np.unique(pieces.links_of(np.fromiter(distinct, np.int64)))] += 1
        if pieces is not None:
            yield counted()

    counts = (docs.select(F.lit(0), text_col).mapInArrow(count, "a_id long, b_id long, n long")
              .groupBy("a_id", "b_id").agg(F.sum("n").alias("n_docs")))
    most = F.max("n_docs").over(Window.partitionBy("a_id"))  # one row per b token at most
    return materialise(counts.withColumn("best", F.col("n_docs") == most))


def align_documents(docs: DataFrame, links: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Per row its id, the numbers of tokens, groups and links, and ``groups``: the ids of
    both tokenizers as ``a1,a2|b1;a3|b2,b3``.

    ``links`` comes from :func:`count_links`. ``n_best`` counts the links whose count is the
    highest of their a token, and ``count_sum`` adds up the counts of all links; both leave
    out the ``rare`` links, which are listed instead and which :func:`add_rare_links` adds.
    A link is common if it makes up a share of all counts so large that at most 500,000
    links can have it; only common ones are broadcast.

    Null and empty texts, and texts whose tokens don't spell them (the piece tokenizer writes
    U+2581 as a blank), have no tokens: zeros and empty groups. Repeated rows count each.
    An empty table gives no rows.
    """
    files = _read_files(docs, folder)
    total = links.agg(F.sum("n_docs")).first()[0] or 0
    common = links.filter(F.col("n_docs") * COMMON_LINKS >= total).select(
        (F.shiftleft("a_id", 32) + F.col("b_id")).alias("link"), "n_docs", "best").toArrow()
    common = common.sort_by("link")
    shared = docs.sparkSession.sparkContext.broadcast(
        (common["link"].to_numpy(), common["n_docs"].to_numpy(), common["best"].to_numpy()))

    def align(batches):
        scores = None
        for ids, texts in _blocks(batches):
            pieces = _Memory.get(files.value)
            numbers = pieces.numbers(texts)
            if scores is None or scores.pieces is not pieces:
                scores = LinkScores(pieces, *shared.value)
            scores.extend()
            counts, groups, rare = np.zeros((len(texts), 6), np.int64), [], []
            for i, (text, parts) in enumerate(zip(texts, numbers)):
                own = [pieces.groups[p] for p in parts]
                groups.append("" if not text or None in own else ";".join(own))
                found = np.zeros(0, np.int64)
                if groups[-1]:
                    row = np.array(parts, np.int64)
                    sums = scores.sums[row]
                    counts[i] = *pieces.counts[row].sum(axis=0), *sums[:, :2].sum(axis=0)
                    found = pieces.links_of(row[sums[:, 2] > 0])
                    found = pieces.links[found[scores.links[found, 2] > 0]]
                rare.append(found)
            offsets = np.cumsum([0, *map(len, rare)])
            yield pa.RecordBatch.from_arrays(
                [ids, *map(pa.array, counts.T.copy()), pa.array(groups, pa.string()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                          pa.array(np.concatenate(rare)))],
                ["id", *COUNTS, "n_best", "count_sum", "groups", "rare"])

    kind = docs.schema[id_col].dataType.simpleString()
    columns = ", ".join(f"{c} long" for c in (*COUNTS, "n_best", "count_sum"))
    return docs.select(id_col, text_col).mapInArrow(
        align, f"id {kind}, {columns}, groups string, rare array<long>").withColumnRenamed(
        "id", id_col)


def add_rare_links(aligned: DataFrame, links: DataFrame) -> DataFrame:
    """Complete ``n_best`` and ``count_sum`` by the links that each row lists as ``rare``.

    No link joined here makes up more than one 500,000th of all, so no key is hot. The rows
    are written once before; leave out wide columns that are not needed."""
    aligned = materialise(aligned.withColumn("row_", F.monotonically_increasing_id()))
    rare = (aligned.select("row_", F.explode("rare").alias("link"))
            .groupBy("row_", "link").agg(F.count(F.lit(1)).alias("times")))
    links = links.select((F.shiftleft("a_id", 32) + F.col("b_id")).alias("link"), "n_docs", "best")
    extra = rare.join(links, "link").groupBy("row_").agg(
        F.sum(F.col("times") * F.col("n_docs")).alias("more"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"))
    zero = F.lit(0).cast("long")
    return aligned.join(extra, "row_", "left").withColumns({
        "n_best": F.col("n_best") + F.coalesce("more_best", zero),
        "count_sum": F.col("count_sum") + F.coalesce("more", zero),
    }).drop("row_", "rare", "more", "more_best")
