import zlib
from collections import Counter

import pyarrow.parquet as parquet
import pytest

from ferrybook.llm.queries import read_table, stratified_shards
from ferrybook.llm.sharding import assign_shards, write_shards
from tests.support import row_multiset, collect_rows

ROW_SCHEMA = "doc_id bigint, source string"
SOURCE_COUNTS = {"hot": 701, "middle": 203, None: 90, "rare": 7, "single": 1}


def _make_mixed_source_df(frame):
    return frame(ROW_SCHEMA, *enumerate(Counter(SOURCE_COUNTS).elements()))


def _assert_balanced_and_contiguous(sharded_rows, num_shards):
    sizes = Counter(row.shard for row in sharded_rows)
    assert set(sizes) <= set(range(num_shards))
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    assert row_multiset(
        *[(row.shard, row.slot) for row in sharded_rows]
    ) == row_multiset(*[(s, n) for s in sizes for n in range(sizes[s])])


def test_shards_are_stratified_by_source_and_ordered_by_fractional_rank(frame):
    sharded_rows = sorted(
        assign_shards(_make_mixed_source_df(frame), 7).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    _assert_balanced_and_contiguous(sharded_rows, 7)
    counts = Counter((row.shard, row.source) for row in sharded_rows)
    assert all(
        abs(counts[shard, source] - size / 7) < 2
        for shard in range(7)
        for source, size in SOURCE_COUNTS.items()
    )
    ranks = sorted(
        ((n + 0.5) / size, source or "")
        for source, size in SOURCE_COUNTS.items()
        for n in range(size)
    )
    assert [row.source or "" for row in sharded_rows] == [source for _, source in ranks]


def test_assignment_depends_on_seed_but_not_input_partitioning(frame):
    df = _make_mixed_source_df(frame)
    baseline = collect_rows(assign_shards(df, 4))
    assert collect_rows(assign_shards(df.repartition(5), 4)) == baseline
    assert len(collect_rows(assign_shards(df, 4, seed=1)) & baseline) < 20


def test_handles_duplicates_nulls_column_name_collisions_and_more_shards_than_rows(
    frame,
):
    input_rows = [(1, "a", "r", "p", "old")] * 3 + [(None, None, None, None, None)] * 2
    sharded_df = assign_shards(
        frame(f"{ROW_SCHEMA}, row string, place string, Shard string", *input_rows), 8
    )
    assert sharded_df.columns == ["doc_id", "source", "row", "place", "shard", "slot"]
    assert collect_rows(sharded_df, "doc_id", "source", "row", "place") == row_multiset(
        *[row[:4] for row in input_rows]
    )
    _assert_balanced_and_contiguous(sharded_df.collect(), 8)


def test_accepts_empty_input_and_rejects_zero_shards(frame):
    assert assign_shards(frame(ROW_SCHEMA), 3).isEmpty()
    with pytest.raises(ValueError, match="one shard"):
        assign_shards(frame(ROW_SCHEMA), 0)


def test_shard_files_are_written_in_slot_order(frame, tmp_path):
    write_shards(
        assign_shards(_make_mixed_source_df(frame), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot
            for file in files
            for slot in parquet.read_table(file)["slot"].to_pylist()
        ] == list(range(334))


def test_sizes_and_checksums_for_null_empty_and_long_texts(spark, frame, tmp_path):
    texts = [None, "", "é" * 2_000_000]
    docs_df = frame("doc_id bigint, text string", *enumerate(texts)).selectExpr(
        "*", "string(NULL) AS source", "0 AS size"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    sharded_rows = collect_rows(
        stratified_shards(spark, str(tmp_path)), "doc_id", "size", "text_crc32"
    )
    assert sharded_rows == row_multiset(
        (0, 1, 0), (1, 1, 0), (2, 4_000_001, zlib.crc32(texts[2].encode()))
    )


def test_assigns_every_document_in_standard_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    sharded_rows = stratified_shards(spark, data_dir).collect()
    _assert_balanced_and_contiguous(sharded_rows, 16)
    texts = {
        doc.doc_id: doc.text.encode()
        for doc in read_table(spark, data_dir, "documents").collect()
    }
    assert row_multiset(*[row[:4] for row in sharded_rows]) == row_multiset(
        *[(n, len(t) + 1, zlib.crc32(t), "rows") for n, t in texts.items()]
    )
