"""A weekly run must not shuffle products, dictionary entries or master rows unaffected by its changes."""

import pytest
from pyspark.sql import DataFrameWriter
from brandweave.plans.match_clusters import brand_cluster_job
from brandweave.plans.spelling_clusters import leftover_publish_job
from brandweave.plans.staging import stage_match_delta
from brandweave.plans.weekly import weekly_run
from tests.support import bag, date_partition_values, rows, write_tables

EXISTING_CLUSTER_IDS = {
    f"Settled {cluster_id}": cluster_id for cluster_id in range(1, 501)
}
# Synthetic padding, large enough that any shuffle of the existing brands' rows shows up in the metrics.
PADDING = "x" * 2000
TOTAL_PADDING_BYTES = len(EXISTING_CLUSTER_IDS) * len(PADDING)


def count_shuffled_bytes(node):
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
        return count_shuffled_bytes(
            node.plan() if "Stage" in node_type else node.executedPlan()
        )
    node_bytes = (
        node.metrics().apply("dataSize").value()
        if node_type == "ShuffleExchangeExec"
        else 0
    )
    return node_bytes + sum(
        count_shuffled_bytes(node.children().apply(i))
        for i in range(node.children().size())
    )


@pytest.fixture
def shuffled(configure, monkeypatch):
    """Record the bytes shuffled for each DataFrame written, with automatic broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    shuffle_sizes = []
    original_init = DataFrameWriter.__init__

    def init_spy(writer, df):
        df.collect()
        shuffle_sizes.append(
            count_shuffled_bytes(df._jdf.queryExecution().executedPlan())
        )
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_spy)
    return shuffle_sizes


@pytest.fixture(scope="module")
def quiet_week(tmp_path_factory):
    """Write input tables with one new match, one unmatched brand and many already clustered brands."""
    pair = {"sku_uuid_a": "a", "sku_uuid_b": "b"}
    brands = {
        "a": "Acme",
        "b": "Birch's",
        **dict.fromkeys(EXISTING_CLUSTER_IDS, PADDING),
    }
    entries = [
        {"crawled_name": name, "product_url_1": PADDING}
        for name in EXISTING_CLUSTER_IDS
    ]
    update = {
        "change_no": 1,
        "cluster_id": 7,
        "crawled_name": "'Acme'",
        "updated_date": "2024-01-01",
    }
    return write_tables(
        tmp_path_factory.mktemp("quiet"),
        match_snapshots=[
            {
                **pair,
                **date_partition_values("2024-01-01"),
                "segment": "pets",
                "match_source": "fastlane",
            }
        ],
        staged_matches=[{**pair, "brand_a": "Acme", "brand_b": "Birch's"}],
        store_priorities=[{"store": "south", "priority": 1}],
        product_dim=[
            {
                "uuid_n": key,
                "brand": brand,
                "product_segment": "pets",
                "source": "south",
            }
            for key, brand in brands.items()
        ],
        crawled_brands=[
            *entries,
            *({"crawled_name": name} for name in ("Acme", "Birch's", '"Zoo"')),
        ],
        brand_master=[
            {"crawled_name": "Acme", "cluster_id": -1, "source": "UC"},
            *(
                {
                    **entry,
                    "cluster_id": EXISTING_CLUSTER_IDS[entry["crawled_name"]],
                    "source": "BC",
                }
                for entry in entries
            ),
        ],
        pending_changes=[{**update, "query_type": "U"}],
    )


@pytest.mark.parametrize(
    "job, columns, expected",
    [
        (stage_match_delta, ("brand_a", "brand_b"), {"Acme": "Birch's"}),
        (
            brand_cluster_job,
            ("crawled_name", "query_type"),
            {"Acme": "U", "Birchs": "I"},
        ),
        (
            leftover_publish_job,
            ("crawled_name", "query_type"),
            {"Acme": "U", "Birchs": "I", "Zoo": "I"},
        ),
    ],
)
def test_weekly_stage_does_not_shuffle_full_tables(
    spark, quiet_week, shuffled, job, columns, expected
):
    assert rows(job(spark, quiet_week), *columns) == bag(expected.items())
    assert 0 < sum(shuffled) < TOTAL_PADDING_BYTES / 2
