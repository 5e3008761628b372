"""Small per-report test cases with hand-computed results, to catch rules that both the job and its SQL get wrong."""

from datetime import date, datetime, timezone

import pytest

from brandweave.cli import discover_jobs
from tests.support import bag, date_partition_values, rows, write_tables

WEEKS = [date(2024, 1, day) for day in (1, 8, 15, 22)]
EARLY, LATE = (datetime(2024, 1, day, tzinfo=timezone.utc) for day in (1, 9))


def table(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


def make_staged_matches(*brand_pairs):
    """Build one staged match per brand pair, each with unique product IDs."""
    matches = (
        (f"{index}a", f"{index}b", *pair) for index, pair in enumerate(brand_pairs)
    )
    return table("sku_uuid_a sku_uuid_b brand_a brand_b", *matches)


def snapshots(*weekly_pairs, **extra_columns):
    """Build match snapshot rows for consecutive weeks, given one list of pairs per week."""
    common_columns = {"segment": "pets", "match_source": "fastlane", **extra_columns}
    columns = "sku_uuid_a sku_uuid_b score"
    return [
        {**common_columns, **date_partition_values(str(day)), **row}
        for day, pairs in zip(WEEKS, weekly_pairs)
        for row in table(columns, *pairs)
    ]


def clusters(**names_by_cluster):
    """Build brand master rows. For example, BC1="ab" puts names "a" and "b" in cluster 1 with source BC."""
    members = (
        (key[:2], int(key[2:] or -1), name)
        for key in names_by_cluster
        for name in names_by_cluster[key]
    )
    return table("source cluster_id crawled_name", *members)


def products(*pairs):
    return table(
        "uuid_n brand source product_segment",
        *((*pair, "north", "pets")[:4] for pair in pairs),
    )


def dictionary(*names):
    return table("crawled_name", *((name,) for name in names))


STORES = table("store priority", ("north", 2), ("south", 3), ("south", 1))
CRAWLS = table(
    "uuid store_name brand product_url image_url crawled_at",
    ("x<>1", "north", "Acme", "n1", "i1", LATE),
    ("y<>1", "north", "Zed's", "n0", "i0", LATE),
    ("x<>2", "south", "Acme", "s2", None, EARLY),
    ("x<>3", "closed", "Acme", "c3", "i3", EARLY),
    ("x<>4", "south", None, "s4", "i4", EARLY),
)
REVIEWED = "source cluster_id crawled_name standard_name user_id updated_date"
PENDING_CHANGE_COLUMNS = "change_no query_type crawled_name cluster_id updated_date"

# Job name -> (input tables, job options, expected rows).
CASES = {
    "abnormal_cluster_members": (
        {"brand_master": clusters(BC1="abcc", BC2="dde", SC3="fgh")},
        {"max_size": 2},
        [(1, "a", 3), (1, "b", 3), (1, "c", 3)],
    ),
    "abnormal_cluster_split": (
        {"staged_matches": make_staged_matches("ab", "ba", "bc", "xy")},
        {"max_size": 2},
        [
            ("a", "a", 2, 2),
            ("b", "a", 2, 2),
            ("c", "c", 1, 2),
            ("x", "x", 2, 1),
            ("y", "x", 2, 1),
        ],
    ),
    "approx_heavy_brands": (
        {"staged_matches": make_staged_matches("aa", "ab", "cd", ("a", None))},
        {"min_share": 0.5},
        [("a", 4)],
    ),
    "brand_dictionary_build": (
        {"crawled_products": CRAWLS, "store_priorities": STORES},
        {},
        [("Acme", ["north", "south"], "s2", None, "n1")],
    ),
    "brand_edge_list": (
        {
            "staged_matches": make_staged_matches(("a'", "b"), "bc", "aa", ("z", None)),
            "crawled_brands": dictionary("a", '"b"'),
        },
        {},
        [
            ("a", "b", True),
            ("b", "a", True),
            ("b", "c", False),
            ("c", "b", False),
            ("a", "a", True),
        ],
    ),
    "brand_edges_by_id": (
        {"staged_matches": make_staged_matches("aB", "aB", "Ba")},
        {},
        [(1, 0, False, 2), (0, 1, True, 2), (0, 1, False, 1), (1, 0, True, 1)],
    ),
    "brand_hub_scores": (
        {"staged_matches": make_staged_matches("ha", "hb", "ch", "ab", "ba", "hh")},
        {},
        [("h", 3, 1, 1 / 3), ("a", 2, 1, 1.0), ("b", 2, 1, 1.0)],
    ),
    "brand_neighbour_pages": (
        {"staged_matches": make_staged_matches("hb", "ah", "ha", "hh")},
        {"page_size": 2},
        [
            ("h", 1, ["a", "b"], 3),
            ("h", 2, ["h"], 3),
            ("a", 1, ["h"], 1),
            ("b", 1, ["h"], 1),
        ],
    ),
    "brand_text_clean": (
        {
            "crawled_products": table(
                "brand", [" A®  (B) "], ["A B"], ["A B"], ["猫½"], [None]
            )
        },
        {},
        [(" A®  (B) ", "A B", 1, 2), ("A B", "A B", 2, 2), ("猫½", "½", 1, 1)],
    ),
    "catalog_brand_resolve": (
        {
            "product_dim": products(("1", "a'"), ("2", "new's"), ("3", None)),
            "brand_master": table(
                REVIEWED,
                ("BC", 1, "a", "Old", None, EARLY),
                ("SC", 2, "a", "Acme", None, LATE),
            ),
        },
        {},
        [
            ("1", "a'", 2, "SC", "Acme"),
            ("2", "new's", None, None, "news"),
            ("3", None, None, None, None),
        ],
    ),
    "catalog_prepare": (
        {"crawled_products": CRAWLS, "store_priorities": STORES},
        {},
        [
            ("1", "x<>1", "north", "Acme", None, "i1", "n1"),
            ("2", "x<>2", "south", "Acme", None, None, "s2"),
        ],
    ),
    "cluster_link_paths": (
        {
            "staged_matches": make_staged_matches(
                "ha", "hb", "hz", "ac", "bc", "cd", "hy", "pq"
            )
        },
        {"max_size": 2},
        [
            ("h", "h", 0, None),
            *((name, "h", 1, "h") for name in "abyz"),
            ("c", "h", 2, "a"),
            ("d", "h", 3, "c"),
        ],
    ),
    "cluster_report_export": (
        {"brand_master": clusters(BC1=["b", "", "b"], BC2="xyz", BC3="q", SC4="mn")},
        {"max_size": 2},
        [(1, 2, ",b"), (3, 1, "q")],
    ),
    "cluster_review_agreement": (
        {
            "brand_master": table(
                REVIEWED,
                *(
                    ("BC", int(row[0]), *row[1:])
                    for row in "1aX 1bX 1cY 2dY 2e".split()
                ),
            )
        },
        {},
        [("BC", 4, 3, 2, 1, 1 / 3, 0.5)],
    ),
    "cluster_size_distribution": (
        {"brand_master": clusters(BC1="abb", BC2="cd", SC1="efg", UC="hi")},
        {},
        [("BC", 2, 2), ("SC", 3, 1)],
    ),
    "cluster_standard_names": (
        {
            "brand_master": clusters(BC1="abc", BC2="yx"),
            "product_dim": products("1a", "1b", ("2", "b'"), "2b"),
        },
        {},
        [(1, "b", 2, 2, 3), (2, "x", 0, 0, 2)],
    ),
    "delta_loss_funnel": (
        {
            "match_deltas": snapshots(
                ["12", "12", "21", "13", "14", "45", "56", "69", ("1", None)]
            ),
            "product_dim": products("1a", "2b", ("3", "a'"), "4z", ("5", None))
            + table("uuid_n brand", "6a"),
            "store_priorities": STORES,
            "crawled_brands": dictionary(*"ab"),
        },
        {},
        [
            *(("pets", outcome, 2) for outcome in ("edge", "unknown_product")),
            *(
                ("pets", outcome, 1)
                for outcome in (
                    "same_brand",
                    "not_in_dictionary",
                    "no_brand",
                    "out_of_scope",
                )
            ),
        ],
    ),
    "dictionary_cleaning_gaps": (
        {
            "product_dim": products(("1", "A®"), ("2", "A®"), ("3", "B®")),
            "crawled_brands": dictionary("A®", "B®", "B"),
        },
        {},
        [("A®", "A", 2)],
    ),
    "dictionary_new_brands": (
        {
            "crawled_products": CRAWLS,
            "store_priorities": STORES,
            "crawled_brands": dictionary('Zed"s'),
        },
        {},
        [("Acme", 2, 2, EARLY)],
    ),
    "flapping_matches": (
        {
            "match_snapshots": snapshots(
                ["ab", "cd"], ["ba", "cd"], ["ab", "ab"], ["ab"]
            )
        },
        {},
        [("pets", "a", "b", 2, 3, WEEKS[0], WEEKS[3])],
    ),
    "id_set_mapping": (
        {
            "brand_id_sets": table(
                "vintage brand_id_set id",
                ("old", "7,10", 1),
                ("old", "3,4", 2),
                ("new", "10, 7,3,x"),
                ("new", "4,3"),
            )
        },
        {},
        [("10,3,7", 1, [7, 10], 2, 1), ("10,3,7", 2, [3], 2, 1)],
    ),
    "master_integrity_check": (
        {
            "brand_master": clusters(
                BC1="ab", BC2="a", BC3="cd", SC3="ef", UC="gg", UC4="h", BC0="i"
            )
        },
        {},
        [
            *(
                ("a", problem)
                for problem in ("repeated_name", "several_clusters", "lone_member")
            ),
            *((name, "shared_id") for name in "cdef"),
            *[("g", "repeated_name"), ("h", "bad_code"), ("i", "bad_code")],
        ],
    ),
    "master_repair_job": (
        {
            "brand_master": clusters(BC1="ab", BC2="c", SC1="de", XX7="f", UC="g")
            + table(
                REVIEWED,
                ("SC", 1, "a", "New", None, LATE),
                ("UC", -1, "a", "Earlier", None, EARLY),
            )
        },
        {},
        [
            *[
                ("a", 1, "BC", "New", True),
                ("b", 1, "BC", "", False),
                ("g", -1, "UC", "", False),
            ],
            *((name, 8, "SC", "", True) for name in "de"),
            *((name, -1, "UC", "", True) for name in "cf"),
        ],
    ),
    "match_quality_counts": (
        {
            "match_snapshots": snapshots(
                [("1", "2", 0.5)] * 2,
                uuid_a="x<>1",
                uuid_b="x<>2",
                base_source_store="n",
                comp_source_store="s",
            )
            + snapshots(["19"], uuid_a="x<>1", uuid_b="x<>9")
            + snapshots(["12"], uuid_b="x<>2"),
            "crawled_products": CRAWLS * 2,
        },
        {},
        [("pets", WEEKS[0], 4, 2, 3, 3, 2)],
    ),
    "match_retractions": (
        {
            "match_snapshots": snapshots(["xy"], ["ab", "cd", "ef"], ["ba", "ef"]),
            "match_rejections": table("sku_uuid_a sku_uuid_b", "dc"),
        },
        {},
        [("a", "b", True, False), ("c", "d", False, True)],
    ),
    "matched_brand_attributes": (
        {
            "staged_matches": make_staged_matches(("a'", "b"), ("c", None)),
            "crawled_brands": table(
                "crawled_name product_url_1 image_url_1", "a12", "c34"
            ),
        },
        {},
        [("a", True, "1", "2", None), ("b", False, None, None, None)],
    ),
    "matched_extract_job": (
        {
            "crawled_products": CRAWLS,
            "match_deltas": table(
                "uuid_a uuid_b", ("x<>1", "x<>2"), ("x<>1", "x<>1"), ("x<>1", "z<>2")
            ),
        },
        {},
        [
            ("x<>1", "north", "Acme", None, "i1", "n1", 2, 1),
            ("x<>2", "south", "Acme", None, None, "s2", 1, 0),
        ],
    ),
    "missing_brand_fill": (
        {
            "product_dim": products("1b", "2b", "3a", ("7", None), ("8", None)),
            "match_snapshots": snapshots(["71", "27", "73", "37", "87"]),
        },
        {},
        [("7", "b", 2, 3)],
    ),
    "pending_change_effects": (
        {
            "brand_master": clusters(UC="a"),
            "pending_changes": table(
                PENDING_CHANGE_COLUMNS,
                *(
                    (change_no, *row, 1, "2024-01-02")
                    for change_no, row in enumerate(
                        ["Ia", "Ib", "Ub", "Ub", "Uc", "Xd"]
                    )
                ),
            ),
        },
        {},
        zip(
            range(6),
            "abbbcd",
            [
                "name_exists",
                "inserted",
                "updated",
                "superseded",
                "name_unknown",
                "bad_query_type",
            ],
        ),
    ),
    "product_match_groups": (
        {
            "match_snapshots": snapshots(["34"], ["21", "23", "44"]),
            "product_dim": products("1a", "2a", "2z", "3b"),
        },
        {},
        [
            *(("pets", product, "1", 3, 2) for product in "123"),
            ("pets", "4", "4", 1, 0),
        ],
    ),
    "recluster_after_rejections": (
        {
            "brand_master": clusters(BC1="abcdef", BC5="xy"),
            "product_dim": products(*(name * 2 for name in "abcdefxy")),
            "match_snapshots": snapshots(["ab", "bc", "cd"], ["de", "bx", "xc"]),
            "match_rejections": table("sku_uuid_a sku_uuid_b", "cb"),
        },
        {},
        [
            *((1, name, "a", 2, 6) for name in "ab"),
            *((1, name, "c", 3, 1) for name in "cde"),
            (1, "f", "f", 1, -1),
        ],
    ),
    "review_overwrites": (
        {
            "brand_master": table(
                REVIEWED,
                ("BC", 1, "a", "Acme", "u1", LATE),
                ("BC", 1, "b", "", "u1", LATE),
            ),
            "pending_changes": table(
                PENDING_CHANGE_COLUMNS,
                (1, "U", "a'", 7, "2024-01-02"),
                (2, "U", "a", 8, "2024-02-02"),
                (3, "U", "b", 7, "2024-01-02"),
            ),
        },
        {},
        [("a", "Acme", "u1", 1, 1, 7, True)],
    ),
    "snapshot_churn": (
        {
            "match_snapshots": snapshots(
                ["ab", "ab", "cd"], ["ab", "dc", "ef"], [("a", None)]
            )
        },
        {},
        [
            ("pets", "fastlane", WEEKS[0], None, 2, 2, 0),
            ("pets", "fastlane", WEEKS[1], WEEKS[0], 3, 2, 1),
            ("pets", "fastlane", WEEKS[2], WEEKS[1], 0, 0, 3),
        ],
    ),
    "standard_name_inherit_job": (
        {
            "brand_master": clusters(BC1="abm", BC2="cm", BC3="bz")
            + table("crawled_name standard_name", "aA", "cC")
        },
        {},
        [
            *[
                ("a", "A", "reviewed", 1),
                ("c", "C", "reviewed", 1),
                ("b", "A", "inherited", 1),
            ],
            *[("m", None, "conflict", 2), ("z", None, "unreviewed", 0)],
        ],
    ),
    "store_brand_coverage": (
        {
            "product_dim": products("1a", "1z", "2b", "3c", "4d", ("5", None)),
            "brand_master": clusters(BC1="a", SC2="ab", UC="c"),
        },
        {},
        [("north", 5, 1, 1, 1, 1, 1)],
    ),
    "weakest_cluster_matches": (
        {
            "brand_master": clusters(BC1="abc"),
            "product_dim": products("1a", "2b", "3c", "4a", "5z"),
            "match_snapshots": snapshots(
                [(*"12", 0.9), (*"23", 0.5), (*"14", 0.1), (*"15", 0.1)],
                [(*"12", 0.4), (*"31", -1.0)],
            ),
        },
        {"max_size": 2},
        [(1, 1, "1", "2", "a", "b", 0.4), (1, 2, "2", "3", "b", "c", 0.5)],
    ),
    "weighted_brand_pairs": (
        {
            "match_snapshots": snapshots(["13", "31", "23", "12"], ["13", "33"]),
            "product_dim": products("1a", "2a", "3b"),
        },
        {},
        [("a", "b", 2), ("b", "a", 2), ("a", "a", 2), ("b", "b", 1)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_job_output_matches_hand_computed_rows(spark, tmp_path, name):
    tables, options, expected = CASES[name]
    assert rows(
        discover_jobs()[name](spark, write_tables(tmp_path, **tables), **options)
    ) == bag(expected)
