"""Python workers process partner lists a few anchors at a time, regardless of partition size."""

from __future__ import annotations

import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.cli import discover_jobs
from tallyhouse.operators import partner_counts
from tallyhouse.operators.cooccurrence import TILE_SIZE, Baskets
from tests.comparison import assert_matches_sql, get_reference_sql
from tests.datasets import table, write_data

JOBS = [
    "customer_recommendations",
    "content_similar_products",
    "recommender_holdout",
    "product_neighbours",
]


def measure_counting_peak_bytes(batch_count: int) -> int:
    """Return the peak memory, in bytes, traced while counting co-occurrences.

    Every anchor has the same 50 partners in each of 7 lists, which may span two batches.
    """
    attributes = {"last": 10**6, "is_common": 0, "giants": 0, "support": 7}
    attribute_arrays = {name: np.array([value]) for name, value in attributes.items()}
    partner_lists = pa.RecordBatch.from_pylist(
        [{"part": 0, "partners": list(range(50))}] * 5000
    )
    batches = (
        partner_lists.append_column(
            "anchor", pa.array(50 + (np.arange(5000) + 5000 * i) // 7)
        )
        for i in range(batch_count)
    )
    output_row_count = 0
    tracemalloc.start()
    try:
        for counts in partner_counts._count_cooccurrences(attribute_arrays, 2, batches):
            assert counts["number_b"].unique().to_pylist() == [0, 1]
            assert counts["shared"].unique().to_pylist() == [7]
            output_row_count += len(counts)
        assert output_row_count == 2 * batch_count * 5000 // 7
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_peak_memory_does_not_grow_with_batch_count():
    assert 1.2 * measure_counting_peak_bytes(7) > measure_counting_peak_bytes(70)


def measure_peak_bytes_per_partner(giants: int) -> float:
    """Return the peak bytes per partner for one anchor with the maximum number of full tiles.

    Only the last partner appears in every tile.
    """
    tile_count = partner_counts.TILES_PER_ITEM
    last_id = tile_count * TILE_SIZE
    attributes = {
        "last": last_id,
        "is_common": 0,
        "giants": giants,
        "support": tile_count + giants,
    }
    attribute_arrays = {name: np.array([value]) for name, value in attributes.items()}
    partners = np.arange(1, last_id + 1, dtype=np.int32).reshape(tile_count, TILE_SIZE)
    partners[:, -1] = last_id
    columns = dict.fromkeys(
        ("anchor", "part", "circle"), np.zeros(tile_count, np.int64)
    )
    circles = np.zeros((tile_count, TILE_SIZE if giants else 0), np.int64)
    partner_lists = pa.table(
        columns | {"partners": list(partners), "circles": list(circles)}
    )
    tracemalloc.start()
    try:
        counts = list(
            partner_counts._count_cooccurrences(
                attribute_arrays, 3, partner_lists.to_batches(5000)
            )
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    sort_keys = [("shared", "descending"), ("number_b", "ascending")]
    top_pairs = pa.Table.from_batches(counts).sort_by(sort_keys)[:3]
    assert top_pairs.to_pydict() == {
        "number_a": [0, 0, 0],
        "number_b": [last_id, 1, 2],
        "shared": [tile_count, 1, 1],
    }
    return peak_bytes / last_id


def test_anchor_with_millions_of_partners_is_scored_in_chunks():
    assert measure_peak_bytes_per_partner(giants=0) < 24


def test_customer_buying_every_product_adds_no_memory_per_partner():
    assert measure_peak_bytes_per_partner(giants=1) < 24


def test_neighbours_are_exact_when_partners_are_scored_in_small_chunks(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(Baskets, "of", partial(Baskets.of, tile_size=16))
    monkeypatch.setattr("tallyhouse.operators.cooccurrence._CIRCLE_PAIR_COST", 0)
    monkeypatch.setattr(partner_counts, "_PAIRS_PER_SORT", 12)
    monkeypatch.setattr(partner_counts, "_LISTS_PER_COMPARISON", 1)
    neighbours_df = discover_jobs()["product_neighbours"](spark, awkward_dir)
    assert_matches_sql(
        neighbours_df, awkward_dir, get_reference_sql("product_neighbours")
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_uses_map_in_arrow_instead_of_grouped_map(
    spark, tmp_path, monkeypatch, name
):
    data_dir = write_data(
        tmp_path,
        products=table("id name", (1, "Paddle"), (2, "Rope")),
        product_variants=table("id product_id", (1, 1), (2, 2)),
        orders=table("id customer_id", (1, 1)),
        order_items=table("id order_id product_variant_id", (1, 1, 1), (2, 1, 2)),
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().analyzed().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    discover_jobs()[name](spark, data_dir).write.parquet(str(tmp_path / "result"))
    assert "MapInArrow" in "".join(plans) and "FlatMapGroups" not in "".join(plans)
