"""Packing tokenised documents into training sequences of a fixed length.

Each task tokenises its documents and places them as they come: a piece goes into
the open sequence that it fills best. Open sequences are found through a bitset whose
bit ``f`` says that some open sequence has ``f`` tokens of space, so a placement costs
a shift and a lowest-set-bit. A fixed number of sequences is open at a time; when one
too many is, the fullest closes. Nothing is shuffled: a piece's place is known when its
batch has been read. Within a batch, longer pieces go first, which leaves less space.

A task's last sequences may stay part-filled. That costs a few sequences per input
partition, so partitions of some thousand documents or more pack best.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 1024
END_ID = 2
OPEN_SEQUENCES = 2048

# How byte-level BPE vocabularies of this family cut text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBpe:
    """A byte-level BPE tokenizer whose ids follow the merge order, from the text of its JSON file.

    With ``special_tokens``, each of the file's added tokens is one token wherever a text quotes it;
    otherwise it is plain text. ``lengths`` holds every token's bytes by id.
    """

    def __init__(self, tokenizer_json: str, special_tokens: bool = True):
        import tiktoken

        tokenizer = json.loads(tokenizer_json)
        added = {token["content"]: token["id"] for token in tokenizer.get("added_tokens") or ()}
        vocabulary = tokenizer["model"]["vocab"]
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves
        other = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}
        ranks = {
            bytes(byte_of[c] for c in token): i
            for token, i in vocabulary.items()
            if token not in added and all(c in byte_of for c in token)
        }
        self.lengths = np.zeros(max([*vocabulary.values(), *added.values()]) + 1, np.int64)
        for token, i in ranks.items():
            self.lengths[i] = len(token)
        for token, i in added.items():
            self.lengths[i] = len(token.encode())
        self._json, self._special = tokenizer_json, special_tokens
        self._encoding = tiktoken.Encoding(
            "vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added if special_tokens else {}
        )

    def encode(self, text: str) -> np.ndarray:
        """The text's token ids."""
        try:
            return self._encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # About a million white-space characters in a row are too many for its split pattern.
            return np.array(self._slow.encode(text, add_special_tokens=False).ids, np.uint32)

    @cached_property
    def _slow(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.encode_special_tokens = not self._special
        return tokenizer


class OpenSequences:
    """Best-fit placement over a bounded number of open sequences."""

    def __init__(self, first_id: int, capacity: int = SEQUENCE_TOKENS, limit: int = OPEN_SEQUENCES):
        self.capacity, self.limit = capacity, limit
        self.next_id, self.count = first_id, 0
        self.by_space: dict[int, list[int]] = defaultdict(list)
        self.bits = 0

    def _take(self, space: int) -> int:
        own = self.by_space[space]
        sequence = own.pop()
        if not own:
            self.bits ^= 1 << space
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece of 1 to ``capacity`` tokens."""
        fitting = self.bits >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.bits |= 1 << left
            self.count += 1
            if self.count > self.limit:
                self._take((self.bits & -self.bits).bit_length() - 1)
        return sequence, self.capacity - space


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack them into sequences.

    A document is its text's token ids, then ``end_id``. Only documents longer than
    ``capacity`` are cut: into full pieces, with the shorter rest first. Returns one row
    per piece: ``doc_id``, ``piece`` from 0, ``start`` (the document's tokens before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` in
    that sequence. Offsets leave no gap.

    A null text counts as empty: one piece holding ``end_id``. Repeated rows are packed
    as often as they come. An empty table gives no rows; other columns are ignored.
    ``vocabulary_file`` is a byte-level BPE tokenizer's JSON file, read on the Spark driver.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ByteBpe(tokenizer.value).encode
        sequences = OpenSequences(TaskContext.get().partitionId() << 36, capacity, open_sequences)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                yield _packed(part, encode, sequences, end_id)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        pack,
        f"doc_id {kind}, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint",
    )


def _packed(batch: pa.RecordBatch, encode, sequences: OpenSequences, end_id: int) -> pa.RecordBatch:
    tokens = [np.append(encode(text or ""), end_id).astype("<u4") for text in batch.column(1).to_pylist()]
    pieces = []  # document, piece, start, length
    for k, ids in enumerate(tokens):
        rest = len(ids) % sequences.capacity
        cuts = [*([0] if rest else []), *range(rest, len(ids), sequences.capacity), len(ids)]
        pieces += [(k, n, a, b - a) for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
    places = [(0, 0)] * len(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: -pieces[i][3]):
        places[i] = sequences.place(pieces[i][3])
    document, piece, start, length = (np.array(x) for x in zip(*pieces))
    sequence, offset = (np.array(x) for x in zip(*places))
    return pa.RecordBatch.from_arrays(
        [
            batch.column(0).take(pa.array(document)),
            pa.array(piece, pa.int32()),
            pa.array(start, pa.int64()),
            pa.array(length, pa.int64()),
            pa.array([tokens[k][a : a + n].tobytes() for k, _, a, n in pieces], pa.binary()),
            pa.array(sequence, pa.int64()),
            pa.array(offset, pa.int64()),
        ],
        names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"],
    )
