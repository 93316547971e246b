"""URL filtering with wildcard allow and block rules, using a bit-parallel automaton.

Each character of each rule is one bit of a Shift-And state vector (Baeza-Yates and Gonnet 1992),
stored in 64-bit words. One shift and two masks per URL byte advance all rules at once, so matching
is linear in the URL length regardless of wildcards, and no shuffle is needed.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
)

from matinee.llm.arrays import utf8_bytes
from matinee.llm.columns import with_struct_fields

VERDICTS = ("block", "allow")
# Limits the size of the broadcast masks, which take 64 bytes per state.
MAX_STATES = 1 << 22
# Number of 64-bit state words that a task processes per batch.
STATE_WORDS = 1 << 18
# At or below this many active state words, Python integers are faster than NumPy arrays.
FEW_WORDS = 64

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_BYTES = np.arange(256)
_NOTHING = _BYTES < 0
_ANYTHING = _BYTES >= 0
_IN_HOST = _BYTES != ord("/")
_IS_CONTINUATION_BYTE = _BYTES >> 6 == 0b10
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Rule(NamedTuple):
    """``pattern`` is a host, then optionally the start of a path: ``example.com/en/``.

    It fits that host and all its subdomains. ``?`` stands for one character and ``*`` for any
    number of them; neither reaches from the host into the path.
    """

    verdict: str
    pattern: str


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], default: str = "allow"
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, longest matching ``rule`` and that rule's ``verdict``.

    Ties in length go to block rules, then to the earlier rule. If no rule matches, ``default``
    applies. The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters
    lowercased, and the path runs from there to ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``. URLs are never truncated, and rows are classified independently, including
    duplicates. Existing columns with these names are overwritten. Empty input gives empty output.
    """
    if not {default, *(verdict for verdict, _ in rules)} <= set(VERDICTS):
        raise ValueError(f"A verdict is one of {VERDICTS}.")
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule[1]), VERDICTS.index(rule[0]))
    )
    patterns = [pattern for _, pattern in ranked_rules]
    outcomes = pa.StructArray.from_arrays(
        [
            pa.array([*patterns, None], pa.string()),
            [*(verdict for verdict, _ in ranked_rules), default],
        ],
        ["rule", "verdict"],
    )
    rules_broadcast = pages.sparkSession.sparkContext.broadcast(
        (_build_state_masks(patterns), outcomes)
    )

    @arrow_udf("rule string, verdict string")
    def classify_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        masks, outcomes_by_rank = rules_broadcast.value
        batch_size = max(1, STATE_WORDS // len(masks["start"]))
        for urls in batches:
            for offset in range(0, len(urls), batch_size):
                yield outcomes_by_rank.take(
                    _first_matching_rules(urls[offset : offset + batch_size], **masks)
                )

    host, path = parse_host_and_path(col("url"))
    # The dot lets a rule match the bare host, and the slash ends the host even without a path.
    outcome = classify_udf(concat(lit("."), "host", lit("/"), "path"))
    return with_struct_fields(
        pages.withColumns({"host": host, "path": path}), outcome, "rule", "verdict"
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, n) for n in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _compile_states(pattern: str) -> list[list[np.ndarray]]:
    """Compile a pattern into states, each with byte masks for its incoming edge and self-loop."""
    host, path = re.match(r"([^/]*)(.*)", pattern, re.DOTALL).groups()
    states = [[_NOTHING, _IN_HOST]]
    for part, wildcard_bytes in (
        (f".{host.translate(_ASCII_LOWER)}/", _IN_HOST),
        (f"{path}*", _ANYTHING),
    ):
        for byte in part.encode():
            if byte == ord("*"):
                states[-1][1] = wildcard_bytes
            elif byte == ord("?"):
                states.append(
                    [wildcard_bytes & ~_IS_CONTINUATION_BYTE, _IS_CONTINUATION_BYTE]
                )
            else:
                states.append([_BYTES == byte, _NOTHING])
    return states


def _build_state_masks(patterns: Sequence[str]) -> dict[str, np.ndarray]:
    """Pack the states of all rules into consecutive bits of multiword bitmasks."""
    n_states = sum(len(pattern.replace("*", "").encode()) + 3 for pattern in patterns)
    if n_states > MAX_STATES:
        raise ValueError(
            f"The rules need {n_states} states, and at most {MAX_STATES} fit."
        )
    n_words = n_states // 64 + 1
    enter, stay = np.zeros((2, 256, n_words), np.uint64)
    start, final = np.zeros((2, n_words), np.uint64)
    state_index, last_states = 0, []
    for pattern in patterns:
        start[state_index // 64] |= np.uint64(1 << state_index % 64)
        for incoming_bytes, self_loop_bytes in _compile_states(pattern):
            word_index = state_index // 64
            bit = np.uint64(1 << state_index % 64)
            enter[incoming_bytes, word_index] |= bit
            stay[self_loop_bytes, word_index] |= bit
            state_index += 1
        final[word_index] |= bit
        last_states.append(state_index - 1)
    return {
        "enter": enter,
        "stay": stay,
        "start": start,
        "final": final,
        "last_states": np.array(last_states, np.int64),
    }


def _first_matching_rules(
    urls: pa.Array,
    enter: np.ndarray,
    stay: np.ndarray,
    start: np.ndarray,
    final: np.ndarray,
    last_states: np.ndarray,
) -> np.ndarray:
    """Return each canonical URL's first matching rule index, or the rule count if none matches."""
    data, offsets = utf8_bytes(urls)
    accepted = np.zeros((len(urls), len(start)), np.uint64)
    rows, positions, state = (
        np.arange(len(urls)),
        offsets[:-1],
        np.tile(start, (len(urls), 1)),
    )
    while state.size > FEW_WORDS:
        shifted = state << 1
        shifted[:, 1:] |= state[:, :-1] >> 63
        state = shifted & enter[data[positions]] | state & stay[data[positions]]
        positions = positions + 1
        # Stop at the end of a URL, or as soon as every rule has either matched or failed.
        is_active = (positions < offsets[rows + 1]) & (state & ~final).any(axis=1)
        if not is_active.all():
            accepted[rows[~is_active]] = state[~is_active] & final
            rows, positions, state = (
                rows[is_active],
                positions[is_active],
                state[is_active],
            )
    if len(rows):
        suffixes = [
            data[pos:end].tobytes() for pos, end in zip(positions, offsets[rows + 1])
        ]
        accepted[rows] = np.array([*_run_to_end(state, suffixes, enter, stay)]) & final

    word_index = (accepted != 0).argmax(axis=1)
    bits = accepted[np.arange(len(urls)), word_index]
    lowest_set_bit = word_index * 64 + np.bitwise_count(~bits & (bits - 1))
    return np.where(
        bits != 0, np.searchsorted(last_states, lowest_set_bit), len(last_states)
    )


def _run_to_end(
    states: np.ndarray, suffixes: list[bytes], enter: np.ndarray, stay: np.ndarray
) -> Iterator[np.ndarray]:
    """Advance each state vector, packed into one Python integer, over its URL's remaining bytes."""

    def pack_words(masks: np.ndarray) -> list[int]:
        return [
            int.from_bytes(words.tobytes(), "little") for words in masks.astype("<u8")
        ]

    enter_masks = pack_words(enter)
    stay_masks = pack_words(stay)
    for state, suffix in zip(pack_words(states), suffixes):
        for byte in suffix:
            state = state << 1 & enter_masks[byte] | state & stay_masks[byte]
        yield np.frombuffer(state.to_bytes(states[0].nbytes, "little"), "<u8")
