"""Packing tokenized documents into training sequences of bounded length.

Documents are tokenized where they are read; only those longer than a sequence are cut. The pieces,
now a few numbers each, are dealt into large independent lots, and each lot is packed by vector best
fit: from long to short, a piece joins the open sequence that has room for it in every resource
(tokens, documents, attention cost) and would be left with the smallest weighted residual. A lot
wastes at most part of its last sequences, so the number of lots hardly matters.

Defined results: a null or empty text is a document that holds the end mark alone. Repeated rows are
packed like others. An empty table gives an empty table.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.snapshot import materialize
from .text import runs, utf8

#: Pieces packed together in a task.
LOT = 200_000


@lru_cache(maxsize=1)
def token_bytes(tokenizer_file: str):
    """A function from texts (UTF-8 bytes) to their token ids as little-endian unsigned 32-bit numbers.

    For lower-casing tokenizers with word-end marks that drop white space, so that a text's ids are
    those of its words one after another. Each word is encoded once while it is remembered. Most words
    are letters and then punctuation, which such tokenizers always part; the letters of many new words
    are encoded as one string and told apart by their word-end marks, which is faster than one by one.

    A process keeps the function of its last tokenizer, so later tasks know the words of earlier ones.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    last = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    last[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
    table: dict[bytes, bytes] = {}
    stems: dict[str, bytes] = {}

    def encode_each(words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(words, add_special_tokens=False)]

    def encode_letters(words: list[str]) -> None:
        groups = [words[i : i + 500] for i in range(0, len(words), 500)]
        for group, e in zip(groups, tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(e.ids, "<u4")
            stops = np.flatnonzero(last[ids]) + 1
            if len(stops) != len(group):
                stems.update(zip(group, encode_each(group)))
                continue
            data, at = ids.tobytes(), 0
            for word, stop in zip(group, (4 * stops).tolist()):
                stems[word] = data[at:stop]
                at = stop

    def learn(new: list[bytes]) -> None:
        parted, other = [], []
        for w in new:
            text = w.decode("utf-8", "replace")
            word = text.lower()
            stem = word.rstrip(".,;:!?#$%&*|")
            # Python ends a word in a final sigma where the tokenizer doesn't.
            if stem.isalpha() and "\u03a3" not in text:
                parted.append((w, stem, word[len(stem) :]))
            else:
                other.append(w)
        encode_letters([stem for stem in {stem for _, stem, _ in parted} if stem not in stems])
        for mark in {mark for *_, mark in parted}:
            stems[mark] = encode_each([mark])[0]
        for w, stem, mark in parted:
            table[w] = stems[stem] + stems[mark]
        table.update(zip(other, encode_each([w.decode("utf-8", "replace") for w in other])))

    def ids_of(texts: list[bytes]) -> list[bytes]:
        if len(table) > 600_000:
            table.clear()
        if len(stems) > 1_500_000:
            stems.clear()
        words = [t.split() for t in texts]
        learn([w for w in set(chain.from_iterable(words)) if w not in table])
        return [b"".join(map(table.__getitem__, w)) for w in words]

    return ids_of


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                     id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece: id, ``piece`` from 0, ``start`` (ids of the document before it), ``length``
    and ``ids_crc32``; with ``with_ids`` also the ids themselves as little-endian binary."""
    added = "piece int, start long, length long, ids_crc32 long" + (", ids binary" if with_ids else "")
    schema = StructType([docs.schema[id_col]] + StructType.fromDDL(added).fields)
    end = int(end_id).to_bytes(4, "little")

    def cut(batches):
        import pyarrow as pa

        ids_of = token_bytes(tokenizer_file)
        for batch in batches:
            for start, stop in runs(batch.column(1)):
                part = batch.slice(start, stop - start)
                rows, pieces = [], []
                for row, ids in enumerate(ids_of([t or b"" for t in utf8(part.column(1))])):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        held = ids[at : at + 4 * capacity]
                        rows.append(row)
                        pieces.append((piece, at // 4, len(held) // 4, zlib.crc32(held), held))
                columns = list(zip(*pieces))[: 5 if with_ids else 4]
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows))] + [pa.array(c, t) for c, t in zip(columns, types)],
                    names=schema.names)

    return docs.select(id_col, F.col(text_col).alias("__text")).mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int, max_docs: int, max_cost: int,
             weights=(1.0, 0.05, 0.05)) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there.

    ``lengths`` are sorted from long to short. Open sequences are kept by free tokens, so a piece is
    compared with the latest one of each amount: of those with room under all three limits it takes
    the one with the smallest weighted residual after it, and else opens a sequence."""
    free = np.arange(capacity + 1)
    stacks: list[list[int]] = [[] for _ in free]
    docs, cost = np.full(capacity + 1, max_docs + 1), np.zeros(capacity + 1)  # of the latest of each stack
    all_docs, all_cost = [], []
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def expose(level: int) -> None:
        held = stacks[level]
        docs[level], cost[level] = (all_docs[held[-1]], all_cost[held[-1]]) if held else (max_docs + 1, 0)

    for i, length in enumerate(lengths.tolist()):
        d, c = docs[length:] + 1, cost[length:] + length * length
        fits = (d <= max_docs) & (c <= max_cost)
        if fits.any():
            residual = (weights[0] * ((free[length:] - length) / capacity) ** 2 + weights[1] * ((max_docs - d) / max_docs) ** 2
                        + weights[2] * ((max_cost - c) / max_cost) ** 2)
            level = length + int(np.where(fits, residual, np.inf).argmin())
            chosen = stacks[level].pop()
            expose(level)
        else:
            chosen, level = len(all_docs), capacity
            all_docs.append(0)
            all_cost.append(0)
        sequence[i], offset[i] = chosen, capacity - level
        all_docs[chosen] += 1
        all_cost[chosen] += length * length
        if level > length:
            stacks[level - length].append(chosen)
            expose(level - length)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 4096, max_docs: int | None = None, max_cost: int | None = None) -> DataFrame:
    """``pieces`` (with a column ``length``) and their ``sequence_id`` and ``offset``.

    A sequence holds at most ``capacity`` tokens, ``max_docs`` pieces and ``max_cost`` attention cost,
    the sum of squared lengths; the last two default to what the first allows anyway. ``pieces`` should
    be a written table, since it is counted first."""
    max_docs, max_cost = max_docs or capacity, max_cost or capacity**2
    lots = pieces.count() // LOT + 1
    schema = StructType(pieces.schema.fields + StructType.fromDDL("sequence_id long, offset long").fields)
    keys = [c for c, t in pieces.dtypes if c != "length" and not t.startswith(("map", "array", "struct", "binary"))]

    def fill(batches):
        import pandas as pd
        from pyspark import TaskContext

        rows = [b for b in batches if len(b)]
        if rows:
            # The order decides the packing, so it must not depend on how rows arrived.
            lot = pd.concat(rows).sort_values(["length", *keys], ascending=False, kind="stable")
            sequence, offset = best_fit(lot["length"].to_numpy(), capacity, max_docs, max_cost)
            yield lot.assign(sequence_id=sequence + (TaskContext.get().partitionId() << 32), offset=offset)

    return pieces.repartition(lots).mapInPandas(fill, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id",
                   text_col: str = "text", **limits) -> DataFrame:
    """Tokenize, cut and pack ``docs``: one row per piece, as :func:`tokenized_pieces` and :func:`pack`
    describe it."""
    return pack(materialize(tokenized_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col), "pieces"),
                capacity, **limits)
