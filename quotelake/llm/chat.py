"""Format conversations as token ids for training, with a mask of what to learn.

Each turn's text is encoded on its own, so its ids don't depend on what stands
beside it. Control strings mark where a turn starts and ends; they get ids of
their own, after those of the vocabulary, and are put between the texts' ids.
Control strings that occur inside a text are escaped by a backslash after their
first character, so the written conversation can be read back, and no text can
pose as a turn. The mask comes from prefix sums: 1 where a learned text starts,
-1 where it ends.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.tables import in_text_parts
from quotelake.llm.tokens import Encoder

#: Ids of turns that one row of a formatted conversation holds, unless a single turn has more.
IDS_AT_ONCE = 1 << 18
ID = np.dtype("<u4")


@dataclass(frozen=True)
class Template:
    """Control strings before and after the texts of each role.

    A role that has none of its own is written out, between ``other[0]`` and
    ``other[1]``; its text then ends with ``other[2]``. No end of one control
    string may start another.
    """

    roles: tuple[tuple[str, str, str], ...] = (("system", "<<SYS>>", "<</SYS>>"), ("user", "[INST]", "[/INST]"), ("assistant", "<s>", "</s>"))
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    learned: tuple[str, ...] = ("assistant",)

    @property
    def controls(self) -> list[str]:
        return [*(c for _, *pair in self.roles for c in pair), *self.other]

    @cached_property
    def _plain(self) -> re.Pattern:
        return re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in self.controls))

    @cached_property
    def _escaped(self) -> re.Pattern:
        return re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in self.controls))

    def escape(self, text: str) -> str:
        return self._plain.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda m: m[0][0] + m[0][2:], text)

    def read(self, written: str) -> Iterator[tuple[str, str]]:
        """(role, text) of each turn of a written conversation."""
        opening = {start: role for role, start, _ in self.roles}
        parts = re.split("(" + "|".join(map(re.escape, self.controls)) + ")", written)
        named = ""
        for control, text in zip(parts[1::2], parts[2::2]):
            if control == self.other[0]:
                named = self.unescape(text)
            elif control == self.other[1]:
                yield named, self.unescape(text)
            elif control in opening:
                yield opening[control], self.unescape(text)


class Formatter:
    """Writes turns as ids of a byte-level vocabulary and of a template's control strings."""

    def __init__(self, path: str, template: Template) -> None:
        self.encoder, self.template = Encoder(path), template
        first = len(self.encoder.tokens)
        self.control = {c: np.array([first + i], ID).tobytes() for i, c in enumerate(template.controls)}
        self.marks = {role: (self.control[start], self.control[end]) for role, start, end in template.roles}
        self.tokens = [*self.encoder.tokens, *(c.encode() for c in template.controls)]

    def segments(self, role: str, text: str) -> tuple[bytes, bytes, bytes]:
        """Ids before a turn's text, of the text, and after it."""
        content = self.encoder.encode_plain(self.template.escape(text))
        if role in self.marks:
            return self.marks[role][0], content, self.marks[role][1]
        start, middle, end = (self.control[c] for c in self.template.other)
        return start + self.encoder.encode_plain(self.template.escape(role)) + middle, content, end

    def written(self, ids: np.ndarray) -> str:
        """The text that ids stand for, control strings included."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode()


@lru_cache(1)
def _formatter(path: str, template: Template) -> Formatter:
    return Formatter(path, template)


def _joined(turns: list[tuple[bytes, bytes, bytes, bool]]) -> tuple[bytes, bytes]:
    """The ids of consecutive turns, and a byte for each that is 1 where it is learned."""
    sizes = np.array([len(part) // ID.itemsize for turn in turns for part in turn[:3]])
    ends = np.cumsum(sizes)
    learned = np.flatnonzero([turn[3] for turn in turns]) * 3 + 1
    steps = np.zeros(ends[-1] + 1, np.int8)
    steps[ends[learned - 1]] += 1
    steps[ends[learned]] -= 1
    return b"".join(part for turn in turns for part in turn[:3]), np.cumsum(steps[:-1], dtype=np.int8).tobytes()


def format_conversations(turns: DataFrame, tokenizer: str, template: Template = Template(), conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", ids_at_once: int = IDS_AT_ONCE) -> DataFrame:
    """(conversation, part, ids, learned) of all conversations.

    ``ids`` holds little-endian unsigned 32-bit numbers, ``learned`` a byte for
    each: 1 inside the texts of the roles that the template learns. Turns
    follow one another by ``turn``, nulls first; equal ones by role and by ids,
    and repeated rows stay. Null roles and texts count as empty. Texts are
    encoded where they are read. A conversation is then joined turn by turn; a
    long one gives several rows, ``part`` 0, 1 and so on, each of whole turns and
    about ``ids_at_once`` ids, so that a worker never holds all of it.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = _formatter(tokenizer, template).segments
        for batch in in_text_parts(batches, 3):
            roles = [r or "" for r in batch.column(2).to_pylist()]
            columns = zip(*(segments(r, t or "") for r, t in zip(roles, batch.column(3).to_pylist())))
            learned = pa.array([r in template.learned for r in roles])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(roles, pa.string()), *(pa.array(c, pa.binary()) for c in columns), learned], ["key", "turn", "role", "before", "content", "after", "learned"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(5))))
        for key, own in groupby(rows, lambda row: row[0]):
            part, held, size = 0, [], 0
            for _, *segment in own:
                if held and size + sum(map(len, segment[:3])) > ids_at_once * ID.itemsize:
                    yield row_of(key, part, held)
                    part, held, size = part + 1, [], 0
                held.append(segment)
                size += sum(map(len, segment[:3]))
            yield row_of(key, part, held)

    def row_of(key: int, part: int, held: list) -> pa.RecordBatch:
        ids, learned = _joined(held)
        return pa.RecordBatch.from_arrays([pa.array([key], pa.int64()), pa.array([part], pa.int32()), pa.array([ids]), pa.array([learned])], ["key", "part", "ids", "learned"])

    read = turns.select(F.col(conversation).cast("long").alias("key"), F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    encoded = read.mapInArrow(encode, "key long, turn long, role string, before binary, content binary, after binary, learned boolean")
    together = encoded.repartition("key").sortWithinPartitions("key", "turn", "role", "content").select("key", "before", "content", "after", "learned")
    return together.mapInArrow(join, "key long, part int, ids binary, learned binary").withColumnRenamed("key", conversation)


def conversation_digests(formatted: DataFrame, tokenizer: str, template: Template = Template()) -> DataFrame:
    """What formatted conversations hold, read back from their ids and masks.

    ``formatted`` comes straight from ``format_conversations``, so the parts of
    a conversation follow one another. Per conversation: its number of turns,
    a digest of their roles and texts, length and digest of the learned texts,
    and the length of all that is written, control strings and escapes included.
    """
    key = formatted.columns[0]
    kinds = {key: pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = _formatter(tokenizer, template).written
        rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))))
        for name, parts in groupby(rows, lambda row: row[0]):
            turns = loss_chars = chars = 0
            all_turns, all_learned = hashlib.sha256(), hashlib.sha256()
            for _, ids, mask in parts:
                ids, mask = np.frombuffer(ids, ID), np.frombuffer(mask, np.int8)
                text = written(ids)
                chars += len(text)
                for role, content in template.read(text):
                    turns += 1
                    all_turns.update(f"{role}\n{content}\n".encode())
                changes = np.flatnonzero(np.diff(mask, prepend=0, append=0))
                for start, end in changes.reshape(-1, 2).tolist():
                    learned = template.unescape(written(ids[start:end]))
                    loss_chars += len(learned)
                    all_learned.update(learned.encode())
            values = (name, turns, all_turns.hexdigest(), loss_chars, all_learned.hexdigest(), chars)
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds.values())], list(kinds))

    return formatted.mapInArrow(read, f"{key} long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
