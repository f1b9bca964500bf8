"""Packing documents into training sequences with a controlled mixture.

Every source is a queue: its documents' tokens one after the other. Sequences
are filled in turns of ``turn`` tokens. Each source is owed its share of all
tokens packed so far, and its next turn comes when that debt, less what it has
had, reaches half a turn; debts are carried from sequence to sequence. The
moment at which a source's k-th turn falls due depends on k and its share only,
so any partition can work out the place of its own tokens, with all earlier
debts in it, and no task ever replays the schedule or holds a whole queue.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from cartwheel.llm.positions import running_totals
from cartwheel.llm.text import map_batches
from cartwheel.llm.tokens import added_tokens, word_tokens

END = b"\0\0"  # id 0 ends every document


def tokenizer(ranks: bytes, added: tuple[tuple[str, int], ...],
              docs: StructType) -> tuple[Callable[[pa.RecordBatch], pa.RecordBatch], StructType]:
    """A function from batches of documents to doc_id, source, ids (16-bit
    little-endian, closed by the id 0) and n_tokens, and the schema of its
    result. A null text is empty."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode = word_tokens(ranks, added).text
        ids = [encode(t.as_py() or "") + END for t in batch.column("text")]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("source"), pa.array(ids, pa.binary()),
             pa.array([len(x) // 2 for x in ids], pa.int64())],
            ["doc_id", "source", "ids", "n_tokens"])

    return step, StructType([docs["doc_id"], docs["source"]]).add("ids", BinaryType()).add("n_tokens", LongType())


class Schedule:
    """Where the tokens of each source's queue lie in the packed stream."""

    def __init__(self, tokens: list[int], shares: list[float], turn: int):
        self.turn = turn
        self.turns = np.array([t // turn for t in tokens], np.int64)
        rest = np.array([t % turn for t in tokens], np.int64)
        # What is left of each queue after its full turns closes the stream.
        self.rest_at = int(self.turns.sum()) * turn + np.cumsum(rest) - rest
        self.shares = np.array(shares, np.float64)

    def _due(self, source: int, turn: np.ndarray) -> np.ndarray:
        return (turn + 0.5) / self.shares[source]

    def start(self, source: int, turn: np.ndarray) -> np.ndarray:
        """First position of the given turns of ``source``."""
        due = self._due(source, turn)
        at = turn.copy()
        for other in range(len(self.turns)):
            if other == source:
                continue
            # Turns of ``other`` that fall due earlier; of equals, the first source's.
            done = np.floor(due * self.shares[other] + 0.5).astype(np.int64) - 2
            for _ in range(4):
                next_due = self._due(other, done)
                done += (next_due < due) | ((next_due == due) & (other < source))
            at += np.clip(done, 0, self.turns[other])
        return np.where(turn < self.turns[source], at * self.turn, self.rest_at[source])


def pack(docs: DataFrame, ranks_file: str, length: int = 1024, turn: int = 256,
         weights: dict[str | None, float] | None = None) -> DataFrame:
    """Pieces of all documents, placed in sequences of ``length`` tokens.

    Columns: doc_id; start (tokens of the document before the piece); ids, the
    piece's token ids as little-endian 32-bit integers; doc_tokens, with the
    closing id 0; sequence_id and offset, the place of the piece. Every token
    lies in one piece and every sequence is full, but for the last.

    Sources keep the proportions of ``weights`` within about a turn at any
    point, until one runs out; without weights, those of their tokens, so that
    all end together. A source that ``weights`` lacks counts as 1. Null is a
    source of its own. Added tokens are read from the tokenizer's JSON file,
    which lies beside ``ranks_file`` under the same name. The token totals of all sources, one number each, pass
    through the driver. Rows that repeat are packed as often as they occur.
    """
    if length % turn:
        raise ValueError("length must be a multiple of turn")
    file = Path(ranks_file)
    rows = running_totals(docs.select("doc_id", "source", "text"), "source", "n_tokens",
                          tokenizer(file.read_bytes(), added_tokens(file.with_suffix(".json")), docs.schema))
    totals = sorted(rows.groupBy("source").agg(F.sum("n_tokens")).collect(),
                    key=lambda r: (r[0] is None, r[0]))
    sources = {r[0]: i for i, r in enumerate(totals)}
    shares = [float((weights or {}).get(s, 1) if weights else n) for s, n in totals]
    schedule = Schedule([r[1] for r in totals], shares, turn)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        if not len(batch):
            return None
        n, before = (batch.column(c).to_numpy() for c in ("n_tokens", "before"))
        first, last = before // turn, (before + n - 1) // turn
        per_doc = last - first + 1
        doc = np.repeat(np.arange(len(batch)), per_doc)
        k = np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc) + first[doc]
        begin = np.maximum(k * turn, before[doc])
        size = np.minimum((k + 1) * turn, (before + n)[doc]) - begin
        source = np.array([sources[s] for s in batch.column("source").to_pylist()])[doc]
        at = np.empty(len(doc), np.int64)
        for s in np.unique(source):
            mine = source == s
            at[mine] = schedule.start(int(s), k[mine])
        at += begin - k * turn
        start = begin - before[doc]
        # The rest of a queue can lie across the end of a sequence.
        over = np.flatnonzero(at // length != (at + size - 1) // length)
        room = length - at[over] % length
        doc, start, at, size = (np.concatenate(x) for x in (
            (doc, doc[over]), (start, start[over] + room), (at, at[over] + room), (size, size[over] - room)))
        size[over] = room
        order = np.lexsort((start, doc))
        doc, start, at, size = doc[order], start[order], at[order], size[order]
        # Turns that follow each other in one sequence are one piece.
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + size[:-1]) | (at[1:] // length != at[:-1] // length)
        size = np.add.reduceat(size, np.flatnonzero(new))
        doc, start, at = doc[new], start[new], at[new]
        ids = [np.frombuffer(x.as_buffer(), "<u2").astype("<u4") for x in batch.column("ids")]
        pieces = [ids[d][a:a + z].tobytes() for d, a, z in zip(doc.tolist(), start.tolist(), size.tolist())]
        return pa.RecordBatch.from_arrays(
            [pc.take(batch.column("doc_id"), pa.array(doc)), pa.array(start), pa.array(pieces, pa.binary()),
             pa.array(n[doc]), pa.array(at // length), pa.array(at % length)],
            ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    return map_batches(rows, cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, "
                                  "ids binary, doc_tokens long, sequence_id long, offset long")
