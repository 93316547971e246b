"""Test the deletion-neighbourhood join against brute-force edit distance over all line pairs."""

import os
import random

import pytest

from matinee.llm.line_dedup import dedup_lines
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_columns,
    generate_text,
    assert_same_rows,
    table,
)

RESULT_COLUMNS = ("n_lines", "n_removed", "removed_lines")


def run_line_dedup(spark, rows, *args):
    result = dedup_lines(table(spark, rows, DOCUMENT_SCHEMA, *RESULT_COLUMNS), *args)
    return collect_columns(result, "doc_id", "text", *RESULT_COLUMNS)


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if a == b or not max_edits or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = len(os.path.commonprefix([a, b]))
    steps = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in steps
    )


@pytest.mark.parametrize(("max_edits", "min_near_chars"), [(0, 0), (1, 0), (2, 3)])
def test_removed_lines_match_brute_force(spark, max_edits, min_near_chars):
    rng = random.Random(max_edits)
    lines = ["".join(rng.choices("abé", k=rng.randint(1, 30))) for _ in range(120)]
    for _ in range(240):
        line = rng.choice(lines)
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", "a", "b", "漢"])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.append(line or "a")
    rng.shuffle(lines)

    def is_duplicate(a: str, b: str) -> bool:
        return is_within_edit_distance(
            a, b, max_edits if min(len(a), len(b)) >= min_near_chars else 0
        )

    is_removed = [
        any(is_duplicate(line, other) for other in lines[:n])
        for n, line in enumerate(lines)
    ]
    rows, expected = [], []
    for start in range(0, len(lines), 6):
        line_indices = range(start, start + 6)
        removed = [n - start + 1 for n in line_indices if is_removed[n]]
        rows.append((start, "\n".join(lines[n] for n in line_indices)))
        text = "\n".join(lines[n] for n in line_indices if not is_removed[n])
        expected.append((start, text, 6, len(removed), removed))
    assert_same_rows(
        run_line_dedup(spark, reversed(rows), max_edits, min_near_chars), expected
    )


def test_edge_case_rows(spark):
    long_line = generate_text(random.Random(8), 40_000)
    pages = [f"You are on page {chr(0x4E00 + n)} of this site" for n in range(3000)]
    cases = [
        ((None, "Menu\nno id"), ("no id", 2, 1, [1])),
        ((0, "Menu\n\n \nMenu\n"), ("Menu\n\n \n", 5, 1, [4])),
        ((1, "All rights reserved 2023"), ("All rights reserved 2023", 1, 0, [])),
        (
            (2, " Menu\t\r\n\r\nMenus\r\nAll rights reserved 2024"),
            ("\r\nMenus\r", 4, 2, [1, 4]),
        ),
        ((3, "All rights reserved 2034"), ("", 1, 1, [1])),
        ((4, "All rights reserved 1999"), ("All rights reserved 1999", 1, 0, [])),
        ((5, None), (None, 0, 0, [])),
        ((6, ""), ("", 1, 0, [])),
        ((7, "twice\nMenu"), ("twice", 2, 1, [2])),
        ((7, "twice\nMenu"), ("twice", 2, 1, [2])),
        ((8, long_line), (long_line, 1, 0, [])),
        ((9, f"{long_line[:150_000]}!{long_line[150_000:]}"), ("", 1, 1, [1])),
        ((10, f"{long_line}!!"), (f"{long_line}!!", 1, 0, [])),
        ((11, "\n".join(pages)), (pages[0], 3000, 2999, list(range(2, 3001)))),
    ]
    assert_same_rows(
        run_line_dedup(spark, [row for row, _ in cases]),
        [(row[0], *expected) for row, expected in cases],
    )


def test_empty_input_and_invalid_max_edits(spark):
    assert run_line_dedup(spark, []) == []
    with pytest.raises(ValueError, match="max_edits"):
        run_line_dedup(spark, [], -1)
