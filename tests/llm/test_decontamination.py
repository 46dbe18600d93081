"""The q-gram filter must match brute-force alignment of every passage against every document."""

import random

import numpy as np
import pytest

from loanrisk.llm import jobs
from loanrisk.llm.decontamination import (
    MatchRule,
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_rows,
    generate_text,
    with_conflicting_columns,
)


def normalize_text(text: str) -> str:
    return " ".join(text.lower().split())


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance to any substring of the text, using the full DP table."""
    codes = np.array(list(map(ord, text)))
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in passage:
        costs = row + 1
        costs[1:] = np.minimum(costs[1:], row[:-1] + (codes != ord(character)))
        row = np.minimum.accumulate(costs - columns) + columns
    return row.min()


def apply_random_edits(
    rng: random.Random, text: str, edits: int, edit_types: list[tuple[int, int]]
) -> str:
    """Corrupt a text with random edits. Each edit type is (chars deleted, chars inserted)."""
    for _ in range(edits):
        pos, (deleted, inserted) = rng.randrange(len(text)), rng.choice(edit_types)
        text = text[:pos] + "#" * inserted + text[pos + deleted :]
    return text


def sliding_windows(item: str) -> list[str]:
    """Return 48-character windows at stride 12, plus the final one, for items longer than 48."""
    windows = [item[start : start + 48] for start in range(0, len(item) - 48, 12)]
    return [*windows, item[-48:]] if windows else []


def items(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


@pytest.mark.parametrize(
    "edit_percent, alphabet", [(10, "abcdefgh"), (25, "ab"), (0, "abcd")]
)
def test_matches_brute_force_alignment(spark, monkeypatch, edit_percent, alphabet):
    monkeypatch.setattr("loanrisk.llm.decontamination._HITS_AT_ONCE", 500)
    rng = random.Random(edit_percent)

    def random_string(length):
        return "".join(rng.choices(alphabet, k=length))

    passages = [*map(random_string, (30, 31, 49, 80, 150)), "ab" * 20]
    texts = []
    for passage in passages * 20:
        edits = max(len(passage) * edit_percent // 100 + rng.randint(-1, 2), 0)
        edit_types = rng.choice([[(1, 0)], [(0, 1)], [(1, 0), (0, 1), (1, 1)]])
        prefix, suffix = (random_string(rng.choice([0, 7, 40])) for _ in range(2))
        texts.append(
            prefix + apply_random_edits(rng, passage, edits, edit_types) + suffix
        )

    actual = find_benchmark_matches(
        make_documents_df(spark, texts),
        items(spark, enumerate(passages)),
        MatchRule(edit_percent),
        block_chars=200,
    ).collect()
    passages_by_item = [[item, *sliding_windows(item)] for item in passages]
    all_matches = [
        (doc_id, item_id, passage_idx, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item_passages in enumerate(passages_by_item)
        for passage_idx, passage in enumerate(item_passages)
        if (edits := substring_edit_distance(passage, text))
        <= len(passage) * edit_percent // 100
    ]
    full_matches = {match[:2] for match in all_matches if match[2] == 0}
    expected = [
        match for match in all_matches if match[2] == 0 or match[:2] not in full_matches
    ]
    assert (
        sorted((row.doc_id, row.item_id, row.passage, row.edits) for row in actual)
        == expected
    )
    assert len(expected) > len(full_matches) > 30
    for row in actual:
        span = texts[row.doc_id][row.start : row.end]
        assert (
            substring_edit_distance(passages_by_item[row.item_id][row.passage], span)
            == row.edits
        )


def test_ignores_case_and_whitespace_and_reports_original_offsets(spark):
    item = generate_text(5, 20)
    reformatted = item.upper().replace(" ", " \n\t")
    halves = [item[: len(item) // 2], item[len(item) // 2 :]]
    docs = make_documents_df(spark, ["😀   é " + reformatted + " end", *halves])
    match, *excerpts = sorted(
        find_benchmark_matches(docs, items(spark, [(7, item)])).collect()
    )
    assert match == (0, 7, 0, 6, 6 + len(reformatted), 0)
    # Matches do not cross document boundaries: each half matches only its own windows.
    assert [(row.doc_id, row.passage, row.edits) for row in excerpts] == [
        (doc_id, passage_idx, edits)
        for doc_id, half in enumerate(halves, 1)
        for passage_idx, window in enumerate(sliding_windows(item), 1)
        if (edits := substring_edit_distance(window, half)) <= 4
    ]


def test_finds_long_excerpt_of_long_item(spark):
    item = generate_text(6, 2_000)
    matches = find_benchmark_matches(
        make_documents_df(spark, [item[5_000:5_512]]), items(spark, [(1, item)])
    )
    assert matches.count() >= 1


def test_finds_59_character_excerpt_at_any_offset(spark):
    benchmark = {
        size: generate_text(size, 100)[: size - 1] + "."
        for size in (81, 150, 256, 257, 394)
    }
    excerpts = [
        (i, item[pos : pos + 59])
        for i, item in benchmark.items()
        for pos in range(i - 58)
    ]
    texts = [
        f"{generate_text(1, 20)} {excerpt} {generate_text(2, 20)}"
        for _, excerpt in excerpts
    ]
    docs = make_documents_df(
        spark, [*texts, *(item[20:50] for item in benchmark.values())]
    )
    matches = find_benchmark_matches(docs, items(spark, benchmark.items())).collect()
    assert {(row.doc_id, row.item_id) for row in matches} == set(
        enumerate(i for i, _ in excerpts)
    )


def test_short_items_require_exact_whole_word_match_and_skipped_items_are_counted(
    spark,
):
    # The questions and documents are synthetic.
    questions = [
        "Who wrote Emma",
        "What is 2+2?",
        "谁写了这本书",
        "Yes",
        "Not sure",
        " ",
        generate_text(7, 40),
    ]
    expected = {
        "who wrote emma": [(0, 0, 14)],
        '"WHO  wrote\nEmma?"': [(0, 1, 16)],
        "who wrote emmas who wrote emma": [(0, 16, 30)],
        "who wrote Emmanuel": [],
        "who wrote Emmy": [],
        "somewhat is 2+2?": [],
        "Q:What is 2+2?4": [(1, 2, 14)],
        "请问谁写了这本书呢": [(2, 2, 8)],
        "Yes , not sure": [],
    }
    with pytest.warns(UserWarning, match="skipped 2 benchmark item"):
        flagged = flag_contaminated(
            make_documents_df(spark, expected), items(spark, enumerate(questions))
        )
    spans = {
        r.text: [(m.item_id, m.start, m.end) for m in r.matches]
        for r in flagged.collect()
    }
    assert spans == expected


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    trailing_excerpt = EDGE_CASE_TEXTS[8][-100:]
    rows = [(1, trailing_excerpt)] * 2 + [
        (None, EDGE_CASE_TEXTS[6][:90]),
        (2, None),
        (3, ""),
        (4, "one"),
    ]
    benchmark = with_conflicting_columns(items(spark, rows))

    flagged = flag_contaminated(odd_docs, benchmark).collect()
    assert sorted(row.doc_id for row in flagged) == sorted(EDGE_CASE_TEXTS)
    matches = {
        row.doc_id: [m.item_id for m in row.matches]
        for row in flagged
        if row.contaminated
    }
    assert matches == {6: [None], 7: [None], 8: [1]}
    clean_docs = drop_contaminated(odd_docs, benchmark)
    assert clean_docs.dtypes == odd_docs.dtypes
    assert {
        row.doc_id for row in clean_docs.collect()
    } == EDGE_CASE_TEXTS.keys() - matches.keys()

    assert flag_contaminated(no_docs, benchmark).collect() == []
    assert find_benchmark_matches(odd_docs, benchmark.limit(0)).collect() == []


def test_job_flags_all_verbatim_copies_and_only_close_matches(spark, medium_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_dir, "documents")}
    benchmark = {
        row["item_id"]: normalize_text(row["text"])
        for row in read_rows(medium_dir, "benchmark")
    }
    flagged = jobs.benchmark_contamination(spark, medium_dir).collect()
    assert len(flagged) == len(texts) and any(row.contaminated for row in flagged)
    for row in flagged:
        text = normalize_text(texts[row.doc_id])
        verbatim_ids = {item_id for item_id, item in benchmark.items() if item in text}
        assert verbatim_ids <= {match.item_id for match in row.matches}
        for match in row.matches:
            span = normalize_text(texts[row.doc_id][match.start : match.end])
            assert (
                substring_edit_distance(span, benchmark[match.item_id])
                <= match.edits
                <= len(span) / 8
            )
