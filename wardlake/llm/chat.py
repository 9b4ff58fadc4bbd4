"""Render conversations as training text that is guaranteed to parse back to the same turns.

    text      = "<s>" turn*
    turn      = "<<SYS>>" content "<</SYS>>"                      system
              | "[INST]" content "[/INST]"                        user
              | content "</s>"                                    assistant
              | "[ROLE]" content "[/ROLE]" content "[/TURN]"      any other role, by name

Every rendered text is validated by a round trip through the parser. A turn that fails the round trip, because it
contains a marker or a literal escape sequence, is retried with progressively stricter escaping until it passes. Other
turns are left unchanged.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, lit, lower

from wardlake.llm.corpus import map_rows

BEGIN = "<s>"
# Opening and closing markers for each role.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("", "</s>"),
}
OTHER_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
# Every marker starts with "<" or "[", and every escape sequence starts with "&".
ESCAPES = {"<": "&#60;", "[": "&#91;", "&": "&#38;"}

SECTION_TURNS = 1024
PART_CHARS = 1 << 22

_ROLE_OF_RULE = {
    tuple(filter(None, markers)): role for role, markers in ROLE_MARKERS.items()
}
_RULE_OF_FIRST_MARKER = {rule[0]: rule for rule in [*_ROLE_OF_RULE, OTHER_ROLE_MARKERS]}
_MARKERS = [
    BEGIN,
    *(marker for rule in _RULE_OF_FIRST_MARKER.values() for marker in rule),
]
_MARKER = re.compile(f"({'|'.join(map(re.escape, _MARKERS))})")
_ESCAPE = re.compile("|".join(ESCAPES.values()))
# Escaping levels, in the order tried: nothing, markers, markers and escape sequences, then every "<", "[" and "&".
_CONFLICTS = [
    re.compile(f"(?={lookahead}).")
    for lookahead in (
        "(?!)",
        _MARKER.pattern,
        f"{_MARKER.pattern}|{_ESCAPE.pattern}",
        r"[<\[&]",
    )
]

_PART_SCHEMA = "conv_id long, section long, part long, text string, loss_spans array<struct<start: long, end: long>>"
_FORMATTED_SCHEMA = f"{_PART_SCHEMA}, escaped_turns long, is_whole boolean"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 binary, loss_chars long, loss_sha256 binary, formatted_chars long"

Turn = tuple[str, str]


class RenderedConversation(NamedTuple):
    """Rendered training text. `loss_spans` holds the start and end offsets, in code points, of each assistant text."""

    text: str
    loss_spans: list[tuple[int, int]]
    escaped_turns: int


def unescape(content: str) -> str:
    return _ESCAPE.sub(lambda match: chr(int(match[0][2:-1])), content)


def parse(text: str) -> list[Turn] | None:
    """Parse text into (role, text) turns with one marker of lookahead. Return None if it does not match the grammar."""
    tokens = _MARKER.split(text)
    contents = [unescape(content) for content in tokens[::2]]
    markers = tuple(tokens[1::2])
    if markers[:1] != (BEGIN,) or contents[0] or contents[-1]:
        return None
    turns, index = [], 1
    while index < len(markers):
        rule = _RULE_OF_FIRST_MARKER.get(markers[index])
        if (
            not rule
            or markers[index : index + len(rule)] != rule
            or (len(rule) > 1 and contents[index])
        ):
            return None
        index += len(rule)
        turns.append(
            (_ROLE_OF_RULE.get(rule, contents[index - 2]), contents[index - 1])
        )
    return turns


def _frame_turn(turn: Turn, escape: Callable[[str], str] = str) -> tuple[str, str, str]:
    """Return the (prefix, escaped text, suffix) frame for a turn."""
    role, text = turn
    open_role, close_role, close_turn = OTHER_ROLE_MARKERS
    prefix, suffix = ROLE_MARKERS.get(role) or (
        open_role + escape(role) + close_role,
        close_turn,
    )
    return prefix, escape(text), suffix


def _assemble(frames: Iterable[tuple[str, str, str]]) -> str:
    return BEGIN + "".join(segment for frame in frames for segment in frame)


def _frame_turn_losslessly(turn: Turn) -> tuple[str, str, str]:
    """Frame a turn using the lowest escaping level that round-trips."""
    for pattern in _CONFLICTS:
        frame = _frame_turn(turn, partial(pattern.sub, lambda match: ESCAPES[match[0]]))
        if parse(_assemble([frame])) == [turn]:
            return frame
    raise ValueError(f"No escaping makes a turn of role {turn[0]!r} read back")


def render(turns: Sequence[Turn]) -> RenderedConversation:
    """Render turns as text that round-trips exactly through `parse`."""
    frames = unescaped_frames = [_frame_turn(turn) for turn in turns]
    if parse(text := _assemble(frames)) != list(turns):
        frames = [_frame_turn_losslessly(turn) for turn in turns]
        if parse(text := _assemble(frames)) != list(turns):
            raise ValueError(
                "Turns that read back one by one do not read back together"
            )
    spans, offset = [], len(BEGIN)
    for (role, _), (prefix, content, suffix) in zip(turns, frames):
        if role == "assistant":
            spans.append((offset + len(prefix), offset + len(prefix) + len(content)))
        offset += len(prefix) + len(content) + len(suffix)
    return RenderedConversation(
        text,
        spans,
        sum(frame != original for frame, original in zip(frames, unescaped_frames)),
    )


def _split_into_parts(turns: Iterable[Turn], part_chars: int) -> Iterator[list[Turn]]:
    part, part_size = [], 0
    for turn in turns:
        turn_size = sum(map(len, _frame_turn(turn)))
        if part and part_size + turn_size > part_chars:
            yield part
            part, part_size = [], 0
        part.append(turn)
        part_size += turn_size
    if part:
        yield part


def _render_sections(rows: Iterator[tuple], part_chars: int) -> Iterator[tuple]:
    """Render sorted rows. A sentinel row (null role) at the start of section 0 signals that other sections exist."""
    for (conv_id, section), section_rows in groupby(rows, lambda row: row[:2]):
        is_only_section = section == 0
        for is_sentinel, turns in groupby(
            (row[2:] for row in section_rows), lambda turn: turn[0] is None
        ):
            if is_sentinel:
                is_only_section = False
                continue
            for index, (part, next_part) in enumerate(
                pairwise(chain(_split_into_parts(turns, part_chars), [None]))
            ):
                yield conv_id, section, index, *render(
                    part
                ), is_only_section and index == 0 and next_part is None


def format_conversations(
    turns: DataFrame, section_turns: int = SECTION_TURNS, part_chars: int = PART_CHARS
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as one training text per conversation.

    Returns `conv_id`, `section`, `part`, `text`, `loss_spans`, `escaped_turns` and `is_whole`. Very large conversations
    are never collected in one place: each range of `section_turns` turn numbers is a section rendered independently,
    and a section that exceeds `part_chars` is split into parts at turn boundaries. Each part is valid on its own under
    the grammar. `is_whole` flags the common case where a single part of section 0 holds the entire conversation.

    A null text or role is treated as empty, and rows with a null `conv_id` form one conversation. Rows with a null
    `turn` come last, in a null section. Rows with duplicate turn numbers are all kept, ordered by role and text. Turns
    are never split, other columns are ignored, and empty input produces an empty result.
    """
    id_cols = [col(name).cast("long").alias(name) for name in ("conv_id", "turn")]
    rows = turns.select(
        *id_cols, *[coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    )
    sections = rows.withColumn("section", expr(f"turn div {section_turns}"))
    # Union sentinel rows with the turns to avoid joining the texts. Parquet statistics can prune for this filter.
    overflow_turns = rows.filter(
        f"turn is null or turn <= -{section_turns} or turn >= {section_turns}"
    )
    sentinels = overflow_turns.select("conv_id", lit(0).alias("section")).distinct()
    partitioned = sections.unionByName(sentinels, allowMissingColumns=True).repartition(
        "conv_id", "section"
    )
    ordered = partitioned.sortWithinPartitions(
        "conv_id", "section", "turn", "role", "text"
    )
    render_sections = partial(_render_sections, part_chars=part_chars)
    return map_rows(
        ordered.select("conv_id", "section", "role", "text"),
        render_sections,
        _FORMATTED_SCHEMA,
    )


def _compute_digest(
    conv_id: int | None, parts: Iterable[tuple[str, list[dict]]]
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for text, spans in parts:
        if (turns := parse(text)) is None:
            raise ValueError(f"Conversation {conv_id} is not in the chat grammar")
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in spans
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return n_turns, turns_hash.digest(), loss_chars, loss_hash.digest(), formatted_chars


def _digest_single_part_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Replace the text of each single-part conversation with its digest, and pass multipart rows through."""
    for conv_id, section, part, text, spans, is_whole in rows:
        payload = (
            (None, None, _compute_digest(conv_id, [(text, spans)]))
            if is_whole
            else (text, spans, None)
        )
        yield conv_id, section, part, *payload


def _digest_multipart_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (conv_id, digest), parts in groupby(rows, lambda row: row[:2]):
        yield conv_id, *(
            digest.values()
            if digest
            else _compute_digest(conv_id, (row[2:] for row in parts))
        )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted texts into one row of counts and digests per conversation, for validation against the source.

    `turns_sha256` hashes each turn as role, newline, text, newline. `loss_chars` and `loss_sha256` cover the unescaped
    text under the loss mask. Single-part conversations are hashed map-side, so their text is not shuffled. SHA-256 is
    sequential, so the parts of any other conversation stream through a single task, one batch at a time.
    """
    parts = formatted.select(
        "conv_id", "section", "part", "text", "loss_spans", "is_whole"
    )
    reduced = map_rows(
        parts,
        _digest_single_part_conversations,
        f"{_PART_SCHEMA}, digest struct<{_DIGEST_SCHEMA}>",
    )
    ordered = reduced.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("section"), "part"
    )
    digest_input = ordered.select("conv_id", "digest", "text", "loss_spans")
    digests = map_rows(
        digest_input, _digest_multipart_conversations, f"conv_id long, {_DIGEST_SCHEMA}"
    )
    return digests.withColumns(
        {name: lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
    )
