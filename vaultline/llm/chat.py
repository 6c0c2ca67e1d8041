"""Format conversations for training by columnar byte assembly, with a loss mask.

A conversation becomes one text of turns

    <|im_start|>role
    text<|im_end|>

The bytes of a whole batch are put together at once: numpy computes the length
of every segment (header, text, footer), their running offsets and the places to
copy to, and headers and contents go into one preallocated Arrow buffer.

Control strings inside texts are escaped: ``<|`` gets a backslash, ``<\\|``, and
what has backslashes there already gets one more, so each text can be restored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Roles whose texts are trained on.
LEARNED = ("assistant",)
_BYTES = 1 << 20
FORMATTED = "conv_id long, n_turns long, formatted string, loss array<struct<start: int, end: int>>"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(texts: pa.Array) -> pa.Array:
    """Texts without a control string; null becomes empty."""
    return pc.replace_substring_regex(pc.fill_null(texts, ""), r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str | None) -> str:
    """A role on one line, without a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", (role or "").replace("%", "%25").replace("\n", "%0A"))


def unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_string())
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def _copy(into: np.ndarray, at: np.ndarray, source: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
    """Scatter the segments of ``source`` to the offsets ``at`` by index arrays for about a million bytes each."""
    upto = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(upto, upto[first] - sizes[first] + _BYTES, side="right")))
        part, n = slice(first, last), sizes[first:last]
        steps = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        into[np.repeat(at[part], n) + steps] = source[np.repeat(starts[part], n) + steps]
        first = last


def assemble(turns: pa.Table, learned: tuple[str, ...] = LEARNED) -> pa.RecordBatch:
    """Format whole conversations, whose turns (conv_id, role, text) follow each other in order."""
    roles = turns.column("role").combine_chunks().dictionary_encode()
    names = [*roles.dictionary.to_pylist(), None]
    heads = pa.array([f"{START}{escape_role(r)}\n" for r in names], pa.large_string())
    code = pc.fill_null(roles.indices, len(names) - 1).to_numpy(zero_copy_only=False).astype(np.int64)
    texts = escape(turns.column("text").combine_chunks())
    text, t_at = _flat(texts)
    head, h_at = _flat(heads)
    foot = np.frombuffer(END.encode(), np.uint8)
    h_size, t_size = np.diff(h_at)[code], np.diff(t_at)
    size = h_size + t_size + len(foot)
    at = np.cumsum(size) - size
    buffer = pa.allocate_buffer(int(size.sum()), resizable=False)
    into = np.frombuffer(buffer, np.uint8)
    into.flags.writeable or into.setflags(write=True)
    _copy(into, at, head, h_at[:-1][code], h_size)
    _copy(into, at + h_size, text, t_at[:-1], t_size)
    _copy(into, at + h_size + t_size, foot, np.zeros(len(at), np.int64), np.full(len(at), len(foot)))

    ids = turns.column("conv_id").combine_chunks()
    known = pc.fill_null(ids, 0).to_numpy(zero_copy_only=False)
    null = pc.is_null(ids).to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.r_[True, (known[1:] != known[:-1]) | (null[1:] != null[:-1])])
    bounds = np.r_[at[first], size.sum()].astype(np.int64)
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds), buffer)

    # the mask counts code points
    h_points = pc.utf8_length(heads).to_numpy()[code]
    t_points = pc.utf8_length(texts).to_numpy()
    ends = np.cumsum(h_points + t_points + len(END))
    conv = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(at)]))
    end = ends - len(END) - np.r_[0, ends][first][conv]
    learns = np.isin(code, [i for i, r in enumerate(names) if r in learned])
    begin, end = (end - t_points)[learns], end[learns]
    spans = pa.StructArray.from_arrays([pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32))], ["start", "end"])
    counts = np.bincount(conv[learns], minlength=len(first))
    loss = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), spans)
    n_turns = pa.array(np.diff(np.r_[first, len(at)]).astype(np.int64))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(first)), n_turns, formatted.cast(pa.string()), loss],
                                      ["conv_id", "n_turns", "formatted", "loss"])


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted rows so that no conversation is cut between two tables."""
    open_rows: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id")
        if open_rows and ids[0].as_py() != open_rows[-1].column("conv_id")[-1].as_py():
            yield pa.Table.from_batches(open_rows)
            open_rows = []
        same = pc.fill_null(pc.equal(ids, ids[-1]), False) if ids[-1].is_valid else pc.is_null(ids)
        cut = batch.num_rows - int(pc.sum(same).as_py())
        if cut:
            yield pa.Table.from_batches([*open_rows, batch.slice(0, cut)])
            open_rows = []
        open_rows.append(batch.slice(cut))
    if open_rows:
        yield pa.Table.from_batches(open_rows)


def format_conversations(turns: DataFrame, learned: tuple[str, ...] = LEARNED) -> DataFrame:
    """One row per conversation: ``formatted`` text and the spans of it under the ``loss`` mask.

    Turns go by ``turn``, nulls first, then role and text. Null texts and roles
    are empty; repeated rows are turns of their own; rows without a conversation
    id form one conversation. A conversation is one text, so it must fit a task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole(batches):
            yield assemble(table, learned)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(run, FORMATTED))


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape_role(r), unescape(t)) for r, t in _TURN.findall(formatted)]


def chat_report(turns: DataFrame) -> DataFrame:
    """Per conversation, read back from the formatted text: its turns, what the loss mask covers, and digests of both."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text, found = row["formatted"], parse(row["formatted"])
                said = "".join(unescape(text[s["start"]:s["end"]]) for s in row["loss"])
                whole = "".join(f"{role}\n{body}\n" for role, body in found)
                rows.append({"conv_id": row["conv_id"], "n_turns": len(found),
                             "turns_sha256": hashlib.sha256(whole.encode()).hexdigest(), "loss_chars": len(said),
                             "loss_sha256": hashlib.sha256(said.encode()).hexdigest(), "formatted_chars": len(text)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))
    return format_conversations(turns).mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
