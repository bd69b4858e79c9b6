"""Reconstruct and hash conversations from their training windows to verify that formatting lost and added nothing."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame

from hazecast.llm.chat import parse_turns, unescape
from hazecast.llm.frames import map_rows

_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_windows long"
)
_WINDOW_SCHEMA = "first_turn long, n_repeated long, text string, loss_spans array<struct<start: long, end: long>>"
_MAX_BUFFERED_WINDOWS = 64


def _digest(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        for role, text in parse_turns(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def _digest_complete_conversations(chunked: Iterator[list[dict]]) -> Iterator[dict]:
    """Hash short conversations that are complete and in order in this partition; pass all other windows through."""
    for conv_id, windows in groupby(
        chain.from_iterable(chunked), itemgetter("conv_id")
    ):
        buffer = list(islice(windows, _MAX_BUFFERED_WINDOWS))
        expected_starts = list(
            accumulate((window["n_new"] for window in buffer[:-1]), initial=0)
        )
        if (
            buffer[-1]["is_last"]
            and [window["first_turn"] for window in buffer] == expected_starts
        ):
            yield _digest(conv_id, buffer) | {"text": ""}
        else:
            yield from chain(buffer, windows)


def _digest_remaining_conversations(chunked: Iterator[list[dict]]) -> Iterator[dict]:
    for conv_id, rows in groupby(chain.from_iterable(chunked), itemgetter("conv_id")):
        first_row = next(rows)
        yield (
            first_row
            if first_row["first_turn"] is None
            else _digest(conv_id, chain([first_row], rows))
        )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Return one row of digests per conversation, given the windows from ``format_conversations`` in any order.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline. ``loss_sha256``
    hashes the ``loss_chars`` code points under the loss mask. Both use unescaped text. ``formatted_chars`` is the total
    length of the conversation's ``n_windows`` windows.

    Most conversations are hashed in the partition where they were formatted. SHA-256 is sequential, so the windows of
    each remaining conversation are shuffled to a single task and streamed through it in small batches.
    """
    projected = windows.select(
        "conv_id", "first_turn", "n_repeated", "n_new", "is_last", "text", "loss_spans"
    )
    partial_results = map_rows(
        projected, _digest_complete_conversations, f"{_DIGEST_SCHEMA}, {_WINDOW_SCHEMA}"
    )
    return map_rows(
        partial_results.repartition("conv_id").sortWithinPartitions(
            "conv_id", "first_turn"
        ),
        _digest_remaining_conversations,
        _DIGEST_SCHEMA,
    )
