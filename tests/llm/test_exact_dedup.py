"""Test exact deduplication against an in-memory group-by, including groups that span range partitions."""

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_executed_plan, collect_rows, run_sql
from tests.llm.texts import EDGE_CASE_ROWS, generate_text, split_words
from wattmill.llm import exact_dedup, queries
from wattmill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

ROWS = [
    *EDGE_CASE_ROWS,
    *((n, "one hot\ttext" + " " * (n % 7)) for n in range(300)),
    *((1_000 + n, f"{'a long common opening ' * 20}{n % 150}") for n in range(300)),
    (2_000, generate_text(100_000, 1)),
    (2_001, generate_text(100_000, 1).replace("\n", "\r\n")),
    (2_002, "One hot text"),
    (2_003, "one hot text"),
    (None, "one hot\ttext      "),
]


def get_expected_groups():
    groups = defaultdict(list)
    for doc_id, text in sorted(
        ROWS, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups["".join(split_words(text))].append((doc_id, text))
    return groups


def test_merges_groups_across_range_partitions(documents):
    expected = [
        (
            doc_id,
            group[0][0],
            len(group),
            rank == 0,
            sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, group in get_expected_groups().items()
        for rank, (doc_id, _) in enumerate(group)
    ]
    assert_same_rows(
        find_exact_duplicates(documents(ROWS), ranges=12).drop("row_key"), expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(documents):
    deduped_df = drop_exact_duplicates(documents(ROWS))
    assert deduped_df.dtypes == documents([]).dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text", "row_key"),
        [(*group[0], "extra") for group in get_expected_groups().values()],
    )


def test_shuffles_text_once_into_balanced_partitions(documents, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(exact_dedup, "stage", lambda df: staged_dfs.append(df) or df)
    find_exact_duplicates(documents(ROWS).checkpoint(), ranges=12)
    plan = get_executed_plan(staged_dfs[0])
    assert (plan.count("Exchange "), plan.count("Python")) == (1, 0)
    assert (
        staged_dfs[0].groupBy("range").count().agg(F.max("count")).first()[0]
        < 2 * len(ROWS) / 12
    )


def test_report_matches_reference_sql(spark, typical):
    report_df = queries.exact_duplicates(spark, typical)
    expected = run_sql(typical, queries.EXACT_DUPLICATES_SQL)
    assert report_df.columns == expected.column_names
    assert_same_rows(report_df, collect_rows(expected))
