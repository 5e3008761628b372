import numpy as np
import pytest

from brandweave.llm import exact_dedup
from brandweave.llm.cuckoo import (
    INITIAL_BUCKETS,
    KEY_BITS,
    CuckooFilter,
    ResizableCuckooFilter,
)
from brandweave.llm.exact_dedup import DigestIndex, find_exact_duplicates
from brandweave.llm.queries import exact_copies
from brandweave.workspace import ROWS_PER_TASK_SETTING
from tests.llm.corpora import create_df_with_clashing_columns, run_reference_sql
from tests.support import bag, rows

VERDICT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def random_keys(seed, count):
    return np.random.default_rng(seed).integers(1 << KEY_BITS, size=count)


def test_filter_resizes_with_no_false_negatives_and_few_false_positives():
    cuckoo = ResizableCuckooFilter()
    keys = random_keys(1, 50_000)
    hits = cuckoo.add(np.concatenate([keys[:10], keys, keys[-500:]]))
    assert set(hits) >= {*keys[:10], *keys[-500:]} and len(hits) < 530
    assert len(cuckoo.filter.slots) > INITIAL_BUCKETS and np.count_nonzero(
        cuckoo.filter.slots
    ) == len(cuckoo.keys) == len(keys)
    assert (
        cuckoo.filter.contains(keys).all()
        and cuckoo.filter.contains(random_keys(2, 100_000)).sum() < 30
    )

    assert (
        len(cuckoo.remove(np.append(keys[:30_000], random_keys(3, 100_000)))) == 30_000
    )
    assert (
        cuckoo.filter.contains(keys[30_000:]).all()
        and cuckoo.filter.contains(keys[:30_000]).sum() < 10
    )


def test_remove_preserves_other_keys_with_same_tag_and_bucket():
    cuckoo = ResizableCuckooFilter()
    colliding_keys = (5 << 44) + (np.arange(20) << 8)
    cuckoo.add(colliding_keys)
    for num_removed in range(1, len(colliding_keys)):
        cuckoo.remove(colliding_keys[:num_removed])
        assert cuckoo.filter.contains(colliding_keys[num_removed:]).all()


def test_full_filter_reports_overflow():
    assert CuckooFilter.empty(256).insert(random_keys(4, 950))
    assert not CuckooFilter.empty(256).insert(random_keys(4, 1025))


def test_query_matches_reference_sql(spark, on_all_tables):
    @on_all_tables
    def check(folder, _):
        result_df = exact_copies(spark, folder)
        expected = run_reference_sql(exact_copies, folder)
        assert result_df.columns == expected.column_names and rows(result_df) == rows(
            expected
        )


@pytest.mark.parametrize("rows_per_task", [1000, 2], ids=["broadcast", "shuffled"])
def test_handles_null_ids_duplicate_ids_and_duplicate_rows(
    spark, configure, rows_per_task
):
    configure({ROWS_PER_TASK_SETTING: rows_per_task})
    documents = [
        (None, "ab"),
        (4, "ab"),
        (4, "ab"),
        (4, "other"),
        (None, "c d"),
        (5, "cd"),
        (6, None),
        (7, " "),
    ]
    expected = [(None, 4, 3, False), (4, 4, 3, True), (4, 4, 3, False), (4, 4, 1, True)]
    expected += [
        (None, None, 2, True),
        (5, None, 2, False),
        (6, 7, 2, False),
        (7, 7, 2, True),
    ]
    assert rows(
        find_exact_duplicates(create_df_with_clashing_columns(spark, documents)),
        *VERDICT_COLUMNS,
    ) == bag(expected)


def test_key_collisions_are_resolved_by_content(spark, sample, monkeypatch):
    monkeypatch.setattr(exact_dedup, "KEY_BITS", 8)
    assert rows(exact_copies(spark, sample)) == rows(
        run_reference_sql(exact_copies, sample)
    )


def test_saved_index_supports_insert_lookup_and_delete(spark, tmp_path):
    initial_df, index = DigestIndex.empty(spark, 3).insert(
        create_df_with_clashing_columns(spark, [(i, f"text {i}") for i in range(400)])
    )
    index = (
        index.save(str(tmp_path / "first"))
        .delete(initial_df.filter("doc_id < 2"))
        .save(str(tmp_path / "second"))
    )
    incoming_df = create_df_with_clashing_columns(
        spark, [(-1, "text  1"), (-2, "text  2"), (-3, "new"), (-4, "n e w")]
    )
    assert rows(index.lookup(incoming_df)) == bag([(-2, 2)])
    result_df, index = index.insert(incoming_df)
    expected = [
        (-1, -1, 1, True),
        (-2, 2, 2, False),
        (-3, -4, 2, False),
        (-4, -4, 2, True),
    ]
    assert rows(result_df, *VERDICT_COLUMNS) == bag(expected)
    assert rows(index.lookup(incoming_df)) == bag(
        [(-1, -1), (-2, 2), (-3, -4), (-4, -4)]
    )
    assert (
        index.entries.count()
        == sum(len(row["keys"]) // 8 for row in index.filters.collect())
        == 400
    )
    with pytest.raises(FileNotFoundError):
        DigestIndex.load(spark, str(tmp_path))
