"""Tests for shard assignment using a permutation-based consistent hashing lookup table."""

from collections import Counter

import pytest

from cohortmill.llm.sharding import (
    assign_shards,
    build_lookup_table,
    generate_shard_names,
    write_shards,
)
from tests.llm.corpus import create_documents_df, make_edge_case_docs, get_physical_plan
from tests.support import collect_sorted_rows


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    shards = generate_shard_names(10)
    lookup_table = build_lookup_table(shards, 1009)
    assert sorted(Counter(lookup_table).values()) == [100] + [101] * 9
    assert build_lookup_table(shards[::-1], 1009) == lookup_table


def test_adding_shard_moves_few_slots_between_existing_shards():
    before = build_lookup_table(generate_shard_names(40))
    after = build_lookup_table(generate_shard_names(41))
    moved_between_existing = sum(
        old != new and new != "shard-00040" for old, new in zip(before, after)
    )
    assert moved_between_existing < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, slots", [(["a"], 1000), ([], 7), (["a", "a"], 7), (list("abc"), 2)]
)
def test_rejects_invalid_lookup_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_assigns_shards_without_shuffle_and_writes_all_rows(spark, tmp_path):
    docs_df = create_documents_df(spark, make_edge_case_docs())
    shards = ["007", "east", "west"]
    sharded_df = assign_shards(docs_df, shards, slots=101)
    lookup_table = build_lookup_table(shards, 101)
    assert "hashpartitioning" not in get_physical_plan(sharded_df)
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert sorted(written_df.columns) == sorted(docs_df.columns)
    assert collect_sorted_rows(
        written_df, "doc_id", "text", "key"
    ) == collect_sorted_rows(docs_df, "doc_id", "text", "key")
    assignments = set(collect_sorted_rows(written_df, "doc_id", "slot", "shard"))
    assert len(assignments) == len({doc_id for doc_id, _ in make_edge_case_docs()})
    assert all(lookup_table[slot] == shard for _, slot, shard in assignments)
    assert {path.name for path in (tmp_path / "shards").glob("shard=*")} == {
        f"shard={name}" for name in shards
    }


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(create_documents_df(spark, []), ["a"], slots=7),
            str(tmp_path / "shards"),
        ).count()
        == 0
    )
