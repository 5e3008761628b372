"""Manually verified examples: two weekly runs on a small dataset, and a merge of ID sets."""

from collections import defaultdict

from brandweave.plans.catalog_runs import catalog_cluster_job
from brandweave.plans.id_sets import id_set_compare_job, id_set_merge_job
from brandweave.plans.match_clusters import brand_cluster_job
from brandweave.plans.merge_reports import (
    brand_clusters,
    cluster_id_redirects,
    cluster_merge_trace,
    merged_cluster_state,
)
from brandweave.plans.weekly import weekly_run
from brandweave.schemas import SKU_PAIR_COLUMNS
from brandweave.sources.tables import Tables
from tests.support import bag, date_partition_values, rows, write_tables

# Brand pairs linked by each week's product matches, plus three brands that appear in no match.
FIRST_WEEK = [
    ("purina", "purr"),
    ("pro purina", "pro plan"),
    ("apple", "apple inc"),
    ("Perfect-product", "perfect prep eq"),
    ("aerodawg", "aerokat"),
    ("handson equine", "handson"),
    ("handson equine. Llc", "handson"),
    ("dryshod west", "dry shod"),
]
SECOND_WEEK = [
    ("purr", "pro purina"),
    ("apple inc", "apple corp ltd"),
    ("Perfect-product", "perfect prep eq"),
    ("perfect product llc", "Perfect-product"),
    ("trudell", "aerodawg"),
    ("aerokat", "trudell medicin"),
    ("handson equine", "handson"),
    ("touch", "averapack"),
]
UNMATCHED = ["Pure Sole Products ", "Pure Sole Hoof Products ", "Goodwinol"]

# The match clusters after the first week.
FIRST_CLUSTERS = {
    1: {"aerodawg", "aerokat"},
    2: {"Perfect-product", "perfect prep eq"},
    3: {"apple", "apple inc"},
    4: {"pro plan", "pro purina"},
    5: {"purina", "purr"},
    6: {"handson", "handson equine", "handson equine. Llc"},
    7: {"dry shod", "dryshod west"},
}


def example_tables(base_dir, weeks, **extra_tables):
    """Write input tables with one product per brand, using the brand name as the product key."""
    brands = {brand for pairs in weeks.values() for pair in pairs for brand in pair}
    common_fields = {"segment": "pets", "match_source": "fastlane"}
    return write_tables(
        base_dir,
        match_snapshots=[
            {
                **common_fields,
                **date_partition_values(day),
                **dict(zip(SKU_PAIR_COLUMNS, pair)),
            }
            for day in weeks
            for pair in weeks[day]
        ],
        product_dim=[
            {
                "uuid_n": name,
                "brand": name,
                "product_segment": "pets",
                "source": "north",
            }
            for name in brands
        ],
        store_priorities=[{"store": "north", "priority": 1}],
        crawled_brands=[{"crawled_name": name} for name in (*brands, *UNMATCHED)],
        **extra_tables,
    )


def get_master_clusters(master_df):
    clusters = defaultdict(set)
    for source, cluster_id, name in rows(
        master_df, "source", "cluster_id", "crawled_name"
    ):
        clusters[source, cluster_id].add(name)
    return clusters


def test_first_week_builds_clusters_from_csv_exports(spark, tmp_path):
    brands = {*UNMATCHED, *(brand for pair in FIRST_WEEK for brand in pair)}
    catalog = [
        "uuid,store_name,brand,sku,image_url,product_url",
        *(f"Sku<>{name},north,{name},,," for name in brands),
    ]
    matches = [
        "uuid_a,uuid_b,sku_uuid_a,sku_uuid_b,score,base_source_store,comp_source_store"
    ]
    matches += [f"sku<>{a},sku<>{b},{a},{b},0.9,north,north" for a, b in FIRST_WEEK]
    (tmp_path / "catalog.csv").write_text("\n".join(catalog))
    (tmp_path / "matches.csv").write_text("\n".join(matches))
    exports = {
        "crawled_products": f"csv:{tmp_path}/catalog.csv",
        "match_deltas": f"csv:{tmp_path}/matches.csv",
    }
    clusters = enumerate(sorted(FIRST_CLUSTERS.values(), key=min), 1)
    expected = [
        (cluster_id, name, "I") for cluster_id, names in clusters for name in names
    ]
    assert rows(
        catalog_cluster_job(spark, Tables(example_tables(tmp_path, {}), exports))
    ) == bag(expected)


def test_second_week_extends_merges_and_creates_clusters(spark, tmp_path):
    data = example_tables(
        tmp_path,
        {"2024-01-01": FIRST_WEEK + SECOND_WEEK},
        staged_matches=[{"brand_a": a, "brand_b": b} for a, b in SECOND_WEEK],
        brand_master=[
            {"cluster_id": cluster_id, "crawled_name": name, "source": "BC"}
            for cluster_id, names in FIRST_CLUSTERS.items()
            for name in names
        ],
    )
    assert rows(
        brand_cluster_job(spark, data),
        "cluster_id",
        "crawled_name",
        "query_type",
        "folder",
    ) == bag(
        [
            (1, "trudell", "I", "update_brand_cluster"),
            (1, "trudell medicin", "I", "update_brand_cluster"),
            (2, "perfect product llc", "I", "update_brand_cluster"),
            (3, "apple corp ltd", "I", "update_brand_cluster"),
            (4, "purina", "U", "update_brand_cluster"),
            (4, "purr", "U", "update_brand_cluster"),
            (12, "averapack", "I", "new_brand_cluster"),
            (12, "touch", "I", "new_brand_cluster"),
        ]
    )
    assert rows(cluster_id_redirects(spark, data)) == bag([(5, 4, 2, 4)])

    new_clusters = {
        8: {"Perfect-product", "perfect prep eq", "perfect product llc"},
        9: {"aerodawg", "trudell"},
        10: {"aerokat", "trudell medicin"},
        11: {"apple corp ltd", "apple inc"},
        12: {"averapack", "touch"},
        13: {"handson", "handson equine"},
        14: {"pro purina", "purr"},
    }
    members = [
        (cluster_id, name)
        for cluster_id in new_clusters
        for name in new_clusters[cluster_id]
    ]
    assert rows(brand_clusters(spark, data), "cluster_id", "crawled_name") == bag(
        members
    )
    overlaps = {
        (8, 2, 2),
        (9, 1, 1),
        (10, 1, 1),
        (11, 3, 3),
        (13, 6, 6),
        (14, 4, 4),
        (14, 5, 4),
    }
    assert (
        set(rows(cluster_merge_trace(spark, data), "new_id", "old_id", "survivor_id"))
        == overlaps
    )
    state = [
        (cluster_id, name, "kept")
        for cluster_id in (1, 2, 3, 4, 6, 7)
        for name in FIRST_CLUSTERS[cluster_id]
    ]
    state += [
        (1, "trudell", "added"),
        (1, "trudell medicin", "added"),
        (2, "perfect product llc", "added"),
    ]
    state += [
        (3, "apple corp ltd", "added"),
        (4, "purina", "moved"),
        (4, "purr", "moved"),
    ]
    assert rows(merged_cluster_state(spark, data)) == bag(
        [*state, (12, "averapack", "fresh"), (12, "touch", "fresh")]
    )


def test_id_sets_merge_transitively(spark, tmp_path):
    old_sets = [
        "6,2,1",
        "7,8,10",
        "12,15,17",
        "9,11",
        "100,101,102",
        "4,5",
        "21,22,23",
        "31,32,33",
    ]
    new_sets = [
        "100,101,102 ",
        "97,98,99",
        "7,8,9,10",
        "12,15,16,17",
        "4,6",
        "22,23",
        "32,33,34",
    ]
    old_rows = [
        {"id": set_id, "brand_id_set": id_set, "vintage": "old"}
        for set_id, id_set in enumerate(old_sets, 1000)
    ]
    data = write_tables(
        tmp_path,
        brand_id_sets=old_rows
        + [{"brand_id_set": id_set, "vintage": "new"} for id_set in new_sets],
    )
    added = [(1000, 4), (1000, 5), (1001, 9), (1001, 11), (1002, 16), (1007, 34)]
    changes = [(*row, "added") for row in added] + [
        (1013, member, "fresh") for member in (97, 98, 99)
    ]
    assert rows(id_set_merge_job(spark, data).filter("change != 'kept'")) == bag(
        changes
    )
    comparison = rows(id_set_compare_job(spark, data))
    assert (
        len(comparison) == 6
        and ("10,7,8,9", "updated", "10,11,7,8,9", "") in comparison
    )
