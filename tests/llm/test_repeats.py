"""Tests for line-, unit- and byte-level text deduplication against brute-force references."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from listing_ledger.llm.groups import select_id_and_text
from listing_ledger.llm.line_runs import compute_fingerprints, remove_repeated_lines
from listing_ledger.llm.repeated_bytes import remove_repeated_bytes
from listing_ledger.llm.repeated_units import remove_repeated_units
from listing_ledger.llm.suffix_index import SuffixIndex, SuffixSampler
from listing_ledger.llm.workspace import Workspace
from tests.llm.corpus import (
    deduplicate_by_id,
    make_documents_df,
    lower,
    random_text,
    with_edge_case_rows,
)


def find_repeated_positions(
    sequences: dict, window_size: int, skip=lambda doc_id, positions: False
) -> dict[int, set[int]]:
    """Return the positions in each sequence covered by a previously seen window of `window_size` items."""
    seen = set()
    repeated_positions = {doc_id: set() for doc_id in sequences}
    for doc_id, items in sequences.items():
        for start in range(len(items) - window_size + 1):
            window = items[start : start + window_size]
            positions = range(start, start + window_size)
            if not skip(doc_id, positions):
                if window in seen:
                    repeated_positions[doc_id].update(positions)
                seen.add(window)
    return repeated_positions


def make_texts_with_repeats(rng: random.Random) -> list[str]:
    passages = [random_text(rng, n_words) for n_words in (8, 19, 49, 50, 51, 130)] + [
        f"{random_text(rng, 30)}\n{random_text(rng, 30)}"
    ]
    generators = [
        lambda: random_text(rng, rng.randrange(1, 30)),
        lambda: rng.choice(passages),
        lambda: "Ä é 漢 🙂",
    ]
    return [
        "".join(
            rng.choice(generators)() + rng.choice([" ", " ", "\n", "\n\n  "])
            for _ in range(rng.randrange(1, 8))
        )
        for _ in range(90)
    ]


# With very high thresholds only multi-line runs are removed, so single-line deduplication cannot mask a missed run.
@pytest.mark.parametrize(("short_below", "rare_below"), [(10, 5), (10**6, 10**6)])
@pytest.mark.parametrize(("min_lines", "gram_lines"), [(3, 2), (5, 2), (1, 1)])
def test_line_dedup_matches_brute_force(
    spark, min_lines, gram_lines, short_below, rare_below
):
    rng = random.Random(min_lines)
    choices = ["one", "two", " two\r", "three", "four", ""]
    rows = with_edge_case_rows(
        ["\n".join(rng.choices(choices, k=rng.randrange(1, 25))) for _ in range(40)]
    )
    lines = {
        doc_id: text.split("\n") if text else []
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    non_blank = {
        doc_id: [n for n, line in enumerate(doc_lines) if line.encode().strip()]
        for doc_id, doc_lines in lines.items()
    }

    expected = {doc_id: set() for doc_id in lines}
    seen = set()
    for doc_id, line_numbers in non_blank.items():
        for run in zip(*(line_numbers[offset:] for offset in range(min_lines))):
            content = tuple(lines[doc_id][n].encode().strip() for n in run)
            expected[doc_id].update(
                range(run[0], run[-1] + 1) if content in seen else ()
            )
            seen.add(content)

    contents = {
        (doc_id, n): lines[doc_id][n].encode().strip()
        for doc_id in non_blank
        for n in non_blank[doc_id]
    }
    counts = Counter(contents.values())
    for (doc_id, n), content in contents.items():
        if content in seen and (
            len(content) >= short_below or counts[content] >= rare_below
        ):
            expected[doc_id].add(n)
        seen.add(content)

    result = remove_repeated_lines(
        make_documents_df(spark, rows), min_lines, gram_lines, short_below, rare_below
    ).collect()
    assert sorted((r.doc_id, r.removed_lines) for r in result) == [
        (d, sorted(removed)) for d, removed in expected.items()
    ]
    for row in result:
        kept_lines = [
            line
            for n, line in enumerate(lines[row.doc_id])
            if n not in expected[row.doc_id]
        ]
        assert row.text == (
            deduplicate_by_id(rows)[row.doc_id] and "\n".join(kept_lines)
        )
        assert (row.n_lines, row.lines, row["odd.name"]) == (
            len(lines[row.doc_id]),
            "extra",
            "extra",
        )


def test_removes_one_and_two_line_duplicates_regardless_of_document_length(spark):
    # These lines are synthetic test data.
    banner = "Subscribe to our newsletter"
    footer = "All rights reserved"
    texts = [
        banner,
        f"a\n{banner}\n{footer}\nb",
        f"c\n{banner}\n{footer}\nd",
        f" {footer}\r\ne",
        banner,
        "said just twice\nsaid just twice",
    ]
    result = (
        remove_repeated_lines(make_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        banner,
        f"a\n{footer}\nb",
        "c\nd",
        "e",
        "",
        "said just twice",
    ]
    assert [row.removed_lines for row in result] == [[], [1], [1, 2], [0], [0], [1]]


def test_keeps_duplicate_line_only_if_short_rare_and_outside_runs(spark):
    text_counts = {"x" * 9: 4, "y": 5, "z" * 10: 2, "é" * 5: 2, "a\nb\n\nc": 2}
    result = remove_repeated_lines(
        make_documents_df(spark, list(enumerate(Counter(text_counts).elements())))
    ).collect()
    assert Counter(row.text for row in result if row.text) == dict.fromkeys(
        text_counts, 1
    ) | {"x" * 9: 4}


def test_winnowing_fingerprints_are_sparse_and_cover_every_window(spark):
    text = "\n".join(f"line {i}" for i in range(1_000))
    positions = sorted(
        row.position
        for row in compute_fingerprints(
            select_id_and_text(make_documents_df(spark, [(1, text)])), 10, 2
        ).collect()
    )
    assert len(positions) < 250
    assert max(b - a for a, b in zip([-1, *positions], [*positions, 999])) <= 9


@pytest.mark.parametrize(
    ("unit", "separator", "passage_words"),
    [("line", r"\n", 50), ("paragraph", r"\n\s*\n", 4)],
)
def test_unit_dedup_matches_brute_force(spark, unit, separator, passage_words):
    texts = make_texts_with_repeats(random.Random(2))
    rows = with_edge_case_rows([*texts, texts[3].upper().replace(" ", " \t")])
    originals = {doc_id: text or "" for doc_id, text in deduplicate_by_id(rows).items()}

    words, unit_duplicates, seen = {}, {}, set()
    for doc_id, text in originals.items():
        words[doc_id], unit_duplicates[doc_id] = [], set()
        for part in re.split(separator.encode(), lower(text).encode()):
            content = tuple(part.split())
            if content in seen and len(b" ".join(content)) >= 30:
                unit_duplicates[doc_id].update(
                    range(len(words[doc_id]), len(words[doc_id]) + len(content))
                )
            seen.add(content)
            words[doc_id] += content
    sequences = {doc_id: tuple(doc_words) for doc_id, doc_words in words.items()}
    passage_duplicates = find_repeated_positions(
        sequences,
        passage_words,
        lambda doc_id, positions: unit_duplicates[doc_id].issuperset(positions),
    )

    result = remove_repeated_units(
        make_documents_df(spark, rows), unit, passage_words=passage_words
    ).collect()
    assert sorted(row.doc_id for row in result) == list(originals)
    for row in result:
        text, removed_chars = originals[row.doc_id], {
            pos for start, end in row.removed for pos in range(start, end)
        }
        spans = [word.span() for word in re.finditer(r"[^ \t-\r]+", text)]
        removed_words = {
            n
            for n, (start, end) in enumerate(spans)
            if removed_chars.issuperset(range(start, end))
        }
        assert (
            removed_words
            == unit_duplicates[row.doc_id] | passage_duplicates[row.doc_id]
        )
        assert (row.text or "") == "".join(
            char for pos, char in enumerate(text) if pos not in removed_chars
        )
        assert len((row.text or "").encode().split()) == len(spans) - len(removed_words)
        assert (row.text is None, row.start, row.words) == (
            deduplicate_by_id(rows)[row.doc_id] is None,
            "extra",
            "extra",
        )


@pytest.mark.parametrize("unit", ["line", "paragraph"])
def test_unit_size_uses_normalised_whitespace(spark, unit):
    # Synthetic lines of 31, 30 and 29 bytes.
    above_min = "Released under the MIT License."
    at_min = "a b c d e f g h i j k l m n é"
    below_min = "a b c d e f g h i j k l m n o"
    padded = f"  {below_min}\r".replace(" ", " \t")
    rows = list(
        enumerate([above_min, at_min, below_min, above_min, at_min, below_min, padded])
    )
    result = (
        remove_repeated_units(make_documents_df(spark, rows), unit)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        above_min,
        at_min,
        below_min,
        "",
        "",
        below_min,
        padded,
    ]


def test_keeps_top_ranked_occurrence_and_preserves_surrounding_layout(spark):
    line = "this very line is shared by four of the documents"
    rows = [
        (1, f"é\n  {line}\n    next"),
        (2, f"{line}\nend"),
        (3, f"top\n{line}"),
        (4, f"a\n\n{line}\nb"),
    ]
    rank = when(col("doc_id") > 1, F.abs(col("doc_id") - 3))
    result = (
        remove_repeated_units(
            make_documents_df(spark, rows), passage_words=None, rank=rank
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        "é\n    next",
        "end",
        f"top\n{line}",
        "a\n\nb",
    ]
    assert [tuple(span) for span in result[0].removed] == [(1, 4 + len(line))]


@pytest.mark.parametrize(
    ("min_length", "batches", "group_rows"), [(100, 4, 2), (7, 1, 1_000)]
)
def test_byte_dedup_matches_brute_force(spark, min_length, batches, group_rows):
    rng = random.Random(3)
    noise = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=400))
    boundary_cases = [
        noise,
        f"1{noise[:99]}1",
        f"2{noise[200:300]}2",
        noise[300:350],
        noise[350:],
    ]
    low_entropy_texts = ["".join(rng.choices("aé", [40, 1], k=300)) for _ in range(9)]
    rows = with_edge_case_rows(
        [*make_texts_with_repeats(rng), *boundary_cases, *low_entropy_texts]
    )
    bytes_by_doc = {
        doc_id: (text or "").encode()
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    expected = find_repeated_positions(bytes_by_doc, min_length)

    result = remove_repeated_bytes(
        make_documents_df(spark, rows), min_length, batches, 3, group_rows
    ).collect()
    assert sorted(row.doc_id for row in result) == list(bytes_by_doc)
    for row in result:
        doc_bytes, removed = bytes_by_doc[row.doc_id], expected[row.doc_id]
        assert [
            pos for start, end in row.removed for pos in range(start, end)
        ] == sorted(removed)
        assert len(row.removed) == sum(pos - 1 not in removed for pos in removed)
        assert row.kept_bytes == bytes(
            byte for pos, byte in enumerate(doc_bytes) if pos not in removed
        )
        masked_bytes = bytes(
            255 if pos in removed else byte for pos, byte in enumerate(doc_bytes)
        )
        assert row.text == (
            deduplicate_by_id(rows)[row.doc_id] and masked_bytes.decode(errors="ignore")
        )
        assert (row.n_bytes, row.spans) == (len(doc_bytes), "extra")


def test_suffix_index_merges_equal_size_levels_without_losing_suffixes(spark):
    rng = random.Random(4)
    texts = [random_text(rng, 60) for _ in range(4)]
    level_sizes, matched_ids = [], []
    with Workspace() as workspace, SuffixIndex(SuffixSampler(100), shards=2) as index:
        for doc_id, text in enumerate([*texts, texts[1]]):
            matches = index.add(
                select_id_and_text(make_documents_df(spark, [(doc_id, text)])),
                workspace,
            )
            level_sizes.append(index.level_sizes)
            matched_ids.append({row.doc_id for row in matches.collect()})
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    assert matched_ids == [set(), set(), set(), set(), {1, 4}]


@pytest.mark.parametrize(
    "remove", [remove_repeated_lines, remove_repeated_units, remove_repeated_bytes]
)
def test_dedup_handles_empty_input(spark, remove):
    assert remove(make_documents_df(spark, [])).collect() == []
