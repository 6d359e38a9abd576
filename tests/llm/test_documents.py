"""Tests for selecting and deduplicating document rows by key."""

import re

from fieldclock.llm.documents import select_unique_by_keys, row_key
from fieldclock.llm.scratch import materialize
from tests.llm.corpora import documents

ROWS = [
    (1, "a"),
    (1, "a"),
    (1, "b"),
    (2, None),
    (2, None),
    (None, "a"),
    (None, None),
    (3, ""),
    (4, "unwanted"),
]


def select_deduplicated_rows(spark):
    docs = materialize(documents(spark, ROWS))
    return select_unique_by_keys(
        docs, materialize(docs.filter("NOT doc_id <=> 4").select(*row_key()))
    )


def test_deduplicates_rows_and_keys(spark, as_on_a_cluster):
    result = [
        (row.doc_id, row.text) for row in select_deduplicated_rows(spark).collect()
    ]
    assert sorted(result, key=repr) == sorted(set(ROWS[:-1]), key=repr)


def test_documents_and_keys_are_each_shuffled_once(spark, as_on_a_cluster, capsys):
    select_deduplicated_rows(spark).explain()
    assert len(re.findall(r"Exchange hashpartitioning", capsys.readouterr().out)) == 2
