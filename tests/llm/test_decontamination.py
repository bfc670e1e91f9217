"""Tests for benchmark decontamination. The questions defined here are synthetic."""

import pytest

from buzzgauge.llm.decontamination import drop_contaminated, find_leaks
from buzzgauge.llm.queries import benchmark_leaks
from tests.comparing import collect_records, rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)

QUESTION_TEMPLATE = (
    "{0} walks {2} {3} to the shop and {1} walks {4} {3} to the park. If {5} rests for {6} minutes on the way, "
    "how much farther than {1} does {5} have to go?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Tom", "Mia", 3, "miles", 12, "Tom", 40)


@pytest.fixture
def benchmark(spark):
    items = [
        (7, BENCHMARK_ITEM),
        (8, BENCHMARK_ITEM),
        (None, "name the longest river on earth"),
        (2, None),
        (3, "too short"),
    ]
    return spark.createDataFrame(
        [(*item, 0) for item in items], "item_id bigint, text string, key int"
    )


def test_detects_copied_and_reparameterised_questions(spark, benchmark):
    texts = {
        "verbatim": f"one two {BENCHMARK_ITEM} three",
        "shouted": BENCHMARK_ITEM.upper().replace(" ", "\n  "),
        "part": " ".join(BENCHMARK_ITEM.split()[10:24]),
        "changed": QUESTION_TEMPLATE.format(
            "Ana", "Bo", "1,500.5", "km", "seven", "Ana", 5
        ),
        "short item": "Quiz: name the longest river on Earth!",
        "inconsistent": QUESTION_TEMPLATE.format("Ana", "Bo", 4, "km", 9, "Cy", 5),
        "phrase": " ".join(BENCHMARK_ITEM.split()[4:13]),
        "numbers": " ".join(map(str, range(50))) + " too short",
    }
    results = collect_records(
        find_leaks(documents(spark, enumerate(texts.values())), benchmark)
    )
    leaks_by_case = {
        list(texts)[row["doc_id"]]: row for row in results if row["contaminated"]
    }

    assert {
        name: (row["item_id"], row["reparameterised"])
        for name, row in leaks_by_case.items()
    } == {
        "verbatim": (7, False),
        "shouted": (7, False),
        "part": (7, False),
        "changed": (7, True),
        "short item": (None, False),
    }
    match_stats = [
        leaks_by_case["verbatim"][name]
        for name in ["n_items", "coverage", "first_word", "end_word"]
    ]
    assert match_stats == [1, 1.0, 2, 2 + len(BENCHMARK_ITEM.split())]
    assert (
        leaks_by_case["part"]["matched_words"],
        leaks_by_case["changed"]["coverage"],
    ) == (14, 1.0)


def test_match_windows_do_not_cross_document_boundaries(spark, benchmark):
    docs = documents(
        spark, [(1, "name the longest"), (2, "river on earth")], 1
    ).sortWithinPartitions("doc_id")
    assert rows(find_leaks(docs, benchmark), "contaminated") == [(False,)] * 2


def test_drops_only_contaminated_rows_regardless_of_count_or_length(
    spark, benchmark, no_broadcasts
):
    contaminated_docs = [
        *((n, BENCHMARK_ITEM) for n in range(300)),
        (None, BENCHMARK_ITEM * 50),
        (9007, f"{generate_text(1, 400_000)} {BENCHMARK_ITEM}"),
    ]
    clean_df = drop_contaminated(
        documents(spark, [*make_edge_case_documents(), *contaminated_docs]), benchmark
    )
    assert rows(clean_df) == rows(documents(spark, make_edge_case_documents()))


def test_empty_tables(spark, benchmark):
    assert rows(find_leaks(documents(spark, []), benchmark)) == []
    assert rows(
        find_leaks(documents(spark, [(1, None)]), benchmark), "contaminated", "n_items"
    ) == [(False, 0)]
    assert rows(
        find_leaks(documents(spark, [(1, BENCHMARK_ITEM)]), benchmark.limit(0)),
        "contaminated",
    ) == [(False,)]


def test_sample_contamination_matches_substring_search(spark, sample_dir):
    items = [text for (text,) in read_stored_rows(sample_dir, "benchmark", "text")]
    docs = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = sorted(
        (doc_id,) for doc_id, text in docs if any(item in text for item in items)
    )
    assert (
        rows(benchmark_leaks(spark, sample_dir).filter("contaminated"), "doc_id")
        == expected
        != []
    )
