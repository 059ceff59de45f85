"""Test that salting hot keys does not change results. All text, including the email address, is synthetic."""

import pytest

from pedalflow.llm.lines import deduplicate_lines
from pedalflow.llm.sanitisation import sanitise
from pedalflow.llm.simhash import near_duplicate_groups
from pedalflow.llm.substrings import remove_repeated_passages
from pedalflow.llm.warc import extract_archived_pages, read_archives, write_archives
from pedalflow.sources.scratch import scratch_folder
from tests.llm.support import make_documents_df, generate_prose

ORIGINAL = f"{generate_prose(1, 400)}\nWrite to Quillon jq@example.org"
ROWS = [
    *((n, ORIGINAL) for n in range(20)),
    *((n, f"edit{n} {ORIGINAL}") for n in range(20, 40)),
    *((n, generate_prose(n, 70)) for n in range(40, 90)),
    *[(None, ORIGINAL), (None, None), (90, "")] * 3,
]


def archived(docs):
    folder = scratch_folder(docs.sparkSession)
    write_archives(
        docs.selectExpr("doc_id AS page_id", "string(NULL) AS url", "text AS html"),
        folder,
    )
    return extract_archived_pages(read_archives(docs.sparkSession, folder))


@pytest.mark.parametrize(
    "operator",
    [
        archived,
        deduplicate_lines,
        near_duplicate_groups,
        remove_repeated_passages,
        sanitise,
    ],
)
def test_salted_results_match_unsalted_results(spark, request, operator):
    expected = sorted(map(repr, operator(make_documents_df(spark, ROWS)).collect()))
    request.getfixturevalue("all_keys_hot")
    assert sorted(
        map(repr, operator(make_documents_df(spark, ROWS)).collect())
    ) == expected and len(expected) == len(ROWS)
