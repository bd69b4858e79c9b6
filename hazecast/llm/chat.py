"""Format conversations as training windows that fit a token budget."""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, batched, chain, groupby, pairwise, takewhile
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hazecast.llm.frames import WorkerCache, broadcast_if_small, map_rows, stored
from hazecast.llm.tokenization import ByteLevelEncoder
from hazecast.llm.turns import apply_in_turn_order
from hazecast.operators.slices import Slices, max_of, row_count

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, ASSISTANT = "system", "assistant"

_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_WINDOW_SCHEMA = (
    "conv_id long, first_turn long, n_repeated long, n_new long, is_last boolean, n_tokens long, over_budget boolean, "
    "text string, loss_spans array<struct<start: long, end: long>>, input_ids array<int>, loss_mask array<boolean>"
)
_TURN_BATCH_SIZE = 1024
# Even an empty turn has two delimiter tokens and two newlines.
_MIN_TURN_TOKENS = 4


class WindowBudget(NamedTuple):
    """Window limits: ``max_tokens`` in total, with up to ``history_turns`` repeated turns totalling ``history_tokens``.

    A conversation too long for one task is split into segments of ``segment_turns``, which does not affect the output.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 16_384


def escape(text: str) -> str:
    """Escape special tokens by inserting a backslash wherever ``<`` is followed by optional backslashes and ``|``."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a formatted window back into the original role and text of each turn."""
    return [
        (unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(body))
        for role, body in _TURN_PATTERN.findall(text)
    ]


class _Turn(NamedTuple):
    """A turn's header, body and footer, as text and as token ids."""

    role: str
    parts: Sequence[str]
    ids: Sequence[list[int]]


def _format_turn(role: str, text: str) -> tuple[str, str, str]:
    escaped_role = escape(role.replace("%", "%25").replace("\n", "%0A"))
    return f"{TURN_START}{escaped_role}\n", escape(text), f"{TURN_END}\n"


def _tokenize_turns(rows: list[dict], encoder: ByteLevelEncoder) -> Iterator[dict]:
    """Format and tokenize each row's ``role`` and ``text``, and add the result as ``turn``."""
    parts = [_format_turn(row["role"], row["text"]) for row in rows]
    ids, offsets = encoder.encode(pa.array(chain(*parts), pa.string()))
    ids_by_turn = batched(
        (ids[start:stop].tolist() for start, stop in pairwise(offsets)), len(parts[0])
    )
    for row, turn_parts, turn_ids in zip(rows, parts, ids_by_turn, strict=True):
        yield row | {"turn": _Turn(row["role"], turn_parts, turn_ids)}


def _make_window_selector(
    sizes: Sequence[int], roles: Sequence[str], budget: WindowBudget
) -> Callable[[int], tuple]:
    """Return a function that maps a window's first new turn to the indices of its repeated and new turns."""
    token_offsets = [0, *accumulate(sizes)]
    system_indices = [index for index, role in enumerate(roles) if role == SYSTEM]

    def select_window(start: int) -> tuple[list[int], range]:
        n_system_turns = bisect_right(system_indices, start)
        active_system = system_indices[max(n_system_turns - 1, 0) : n_system_turns]
        repeated_system = [index for index in active_system if index < start]
        available_tokens = budget.max_tokens - sum(
            sizes[index] for index in repeated_system
        )
        history_tokens = max(
            min(budget.history_tokens, available_tokens - sizes[start]), 0
        )
        history_start = max(
            start - budget.history_turns,
            bisect_left(token_offsets, token_offsets[start] - history_tokens),
        )
        history_start = min(
            max([history_start, *(index + 1 for index in active_system)]), start
        )
        stop = max(
            bisect_right(token_offsets, token_offsets[history_start] + available_tokens)
            - 1,
            start + 1,
        )
        return [*repeated_system, *range(history_start, start)], range(start, stop)

    return select_window


def choose_windows(
    sizes: Sequence[int], roles: Sequence[str], start: int, budget: WindowBudget
) -> Iterator[tuple[list[int], range]]:
    """Split the turns from ``start`` onward into windows, yielding the indices of each one's repeated and new turns."""
    select_window = _make_window_selector(sizes, roles, budget)
    while start < len(sizes):
        repeated, new = select_window(start)
        yield repeated, new
        start = new.stop


def _get_sizes_and_roles(turns: Sequence[_Turn]) -> tuple[list[int], list[str]]:
    return [sum(map(len, turn.ids)) for turn in turns], [turn.role for turn in turns]


def _render_window(
    repeated: list[_Turn], new: list[_Turn], budget: WindowBudget
) -> dict:
    text, spans, ids, mask = "", [], [], []
    for index, turn in enumerate(repeated + new):
        is_target = index >= len(repeated) and turn.role == ASSISTANT
        for part, part_ids, has_loss in zip(
            turn.parts, turn.ids, (False, is_target, False), strict=True
        ):
            if has_loss:
                spans.append((len(text), len(text) + len(part)))
            text += part
            ids += part_ids
            mask += [has_loss] * len(part_ids)
    return {
        "n_repeated": len(repeated),
        "n_new": len(new),
        "n_tokens": len(ids),
        "over_budget": len(ids) > budget.max_tokens,
        "text": text,
        "loss_spans": spans,
        "input_ids": ids,
        "loss_mask": mask,
    }


def _map_segments(
    segments: DataFrame,
    segment_fn: Callable[[dict, int, Iterator[_Turn]], Iterable[dict]],
    schema: str,
    encoder: WorkerCache,
) -> DataFrame:
    """Call ``segment_fn`` with each segment's first row, the position of its first turn, and an iterator of its turns.

    The system turn active at the start of the segment is prepended, and takes the position just before the other turns.
    """

    def process_partition(chunked: Iterator[list[dict]]) -> Iterator[dict]:
        rows = (
            row for chunk in chunked for row in _tokenize_turns(chunk, encoder.value)
        )
        for _, segment_rows in groupby(rows, itemgetter("conv_id", "segment")):
            first = next(segment_rows)
            system_rows = (
                []
                if first["system"] is None
                else [{"role": SYSTEM, "text": first["system"]}]
            )
            turns = chain(
                system_rows and _tokenize_turns(system_rows, encoder.value),
                [first],
                segment_rows,
            )
            yield from segment_fn(
                first,
                first["position"] - len(system_rows),
                map(itemgetter("turn"), turns),
            )

    return map_rows(
        segments.sortWithinPartitions("conv_id", "segment", "position"),
        process_partition,
        schema,
    )


def _iter_windows(
    start: int, turns: Iterator[_Turn], budget: WindowBudget
) -> Iterator[tuple[list, list, bool]]:
    """Yield ``(repeated, new, is_last)`` for each window. Only the unfinished window is buffered between batches."""
    repeated, new = [], []
    for batch in batched(turns, _TURN_BATCH_SIZE + start):
        buffer = [*repeated, *new, *batch]
        for window_index, (indices, span) in enumerate(
            choose_windows(*_get_sizes_and_roles(buffer), start, budget)
        ):
            if window_index:
                yield repeated, new, False
            repeated = [buffer[index] for index in indices]
            new = buffer[span.start : span.stop]
        start = len(repeated)
    if new:
        yield repeated, new, True


def _format_segment(
    first: dict, origin: int, turns: Iterator[_Turn], budget: WindowBudget
) -> Iterator[dict]:
    """Yield the windows that start at or after the segment's ``entry`` position and before its ``end``."""
    position = first["entry"]
    for repeated, new, is_last in _iter_windows(position - origin, turns, budget):
        if position >= first["end"]:
            return
        yield {
            "conv_id": first["conv_id"],
            "first_turn": position,
            "is_last": is_last,
        } | _render_window(repeated, new, budget)
        position += len(new)


def _find_segment_transitions(
    first: dict, origin: int, stream: Iterator[_Turn], budget: WindowBudget
) -> Iterator[dict]:
    """Map each possible start of this segment's first window to the start of the next segment's first window."""
    sizes, roles = _get_sizes_and_roles(list(stream))
    segment_start = first["segment"] * budget.segment_turns - origin
    select_window = _make_window_selector(sizes, roles, budget)
    indices = range(segment_start, len(sizes))[: budget.segment_turns]
    exits = {}
    for start in reversed(indices):
        stop = select_window(start)[1].stop
        exits[start] = exits.get(stop, origin + stop)
    skipped_tokens = takewhile(
        lambda tokens: tokens <= budget.max_tokens,
        accumulate(sizes[segment_start:], initial=0),
    )
    reachable_exits = [
        exits[start] for start, _ in zip(indices, skipped_tokens, strict=False)
    ]
    yield {
        "conversation": first["conversation"],
        "segment": first["segment"],
        "exits": reachable_exits,
    }


def _resolve_segment_entries(
    chunked: Iterator[list[dict]], segment_turns: int
) -> Iterator[dict]:
    for _, segments in groupby(
        chain.from_iterable(chunked), itemgetter("conversation")
    ):
        entry = 0
        for segment in segments:
            yield segment | {"entry": entry}
            offset = entry - segment["segment"] * segment_turns
            entry = (
                segment["exits"][offset]
                if 0 <= offset < len(segment["exits"])
                else entry
            )


def _format_windows(
    turns: DataFrame, slices: Slices, encoder: WorkerCache, budget: WindowBudget
) -> DataFrame:
    """Build the windows, splitting conversations that are too long for one task into overlapping segments.

    The start of a segment's first window depends on all preceding turns. Each segment therefore precomputes its exit
    position for every possible entry position, so that only these small transition tables are processed sequentially.
    """
    format_segment = partial(_format_segment, budget=budget)
    if not slices.is_split:
        numbered = slices.preceding(slices.assign(turns), position=row_count())
        single_segment_columns = {
            "segment": F.lit(0),
            "system": F.lit(None).cast("string"),
            "entry": F.lit(0),
            "end": F.lit(2**63 - 1),
        }
        rows = numbered.select("conv_id", "position", "role", "text").withColumns(
            single_segment_columns
        )
        return _map_segments(rows, format_segment, _WINDOW_SCHEMA, encoder)

    active_system = max_of(
        F.when(F.col("role") == SYSTEM, F.struct(slices.place, "text"))
    )
    numbered = slices.preceding(
        slices.assign(turns), position=row_count(), system=active_system
    )
    position = F.col("position")
    segment_size = budget.segment_turns
    keys = ["conversation", "segment"]
    earliest_start = F.greatest(
        position - budget.max_tokens // _MIN_TURN_TOKENS - 1, F.lit(0)
    )
    segment = F.explode(
        F.sequence(
            F.floor(earliest_start / segment_size),
            F.floor((position + budget.history_turns) / segment_size),
        )
    )
    system = F.when(
        position == F.col("segment") * segment_size - budget.history_turns,
        F.col("system.text"),
    ).alias("system")
    rows = stored(
        numbered.withColumn("segment", segment).select(
            *keys, "conv_id", "position", "role", "text", system
        )
    )

    schema = "conversation string, segment long, exits array<long>"
    exits = _map_segments(
        rows.repartition(*keys),
        partial(_find_segment_transitions, budget=budget),
        schema,
        encoder,
    )
    sorted_exits = exits.repartition(keys[0]).sortWithinPartitions(*keys)
    resolve_entries = partial(_resolve_segment_entries, segment_turns=segment_size)
    entries = stored(
        map_rows(
            sorted_exits,
            resolve_entries,
            "conversation string, segment long, entry long",
        )
    )
    rows_with_bounds = rows.join(broadcast_if_small(entries), keys).withColumn(
        "end", (F.col("segment") + 1) * segment_size
    )
    return _map_segments(
        rows_with_bounds.repartition(*keys), format_segment, _WINDOW_SCHEMA, encoder
    )


def format_conversations(
    turns: DataFrame, tokenizer: Tokenizer, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows of whole turns, one row per window.

    A window contains the active system turn, some of the history after it, and as many new turns as fit. Its first
    ``n_repeated`` turns are repeated from earlier windows; the remaining ``n_new`` start at position ``first_turn`` of
    the conversation. ``loss_spans`` (code point offsets into ``text``) and ``loss_mask`` (over ``input_ids``) cover the
    text of its new assistant turns, so each is a training target exactly once. The turn delimiters are added as special
    tokens to a copy of the byte-level ``tokenizer`` and are escaped inside texts; ``parse_turns`` reverses this. Turns
    are never truncated: one that does not fit alongside the system turn gets its own window, flagged ``over_budget``.

    A null text or role is treated as empty, rows with a null ``conv_id`` form one conversation, and a null ``turn``
    sorts last. Rows that tie on ``turn``, including duplicates, are all kept and ordered by role and text. Other columns
    are ignored, and empty input produces no windows. The final window of each conversation is flagged ``is_last``.
    """
    chat_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    chat_tokenizer.add_special_tokens([TURN_START, TURN_END])
    encoder = WorkerCache(turns.sparkSession, ByteLevelEncoder(chat_tokenizer))
    return apply_in_turn_order(
        turns,
        ["role", "text"],
        partial(_format_windows, encoder=encoder, budget=budget),
        nulls_first=False,
    )
