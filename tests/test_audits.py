from collections import Counter, defaultdict

from brandweave.plans.group_audits import brand_communities, cluster_bridge_links
from brandweave.plans.match_audits import abnormal_cluster_audit
from tests import brute_force
from tests.support import bag, records, rows, write_tables


def expected_link_evidence(data_dir):
    evidence = defaultdict(set)
    for row in records(data_dir, "staged_matches"):
        if len(edge := {row.brand_a, row.brand_b} - {None}) == 2:
            evidence[min(edge), max(edge)].add(
                frozenset((row.sku_uuid_a, row.sku_uuid_b))
            )
    return evidence


def oversized_groups_by_brand(edges):
    return {
        brand: group
        for group in brute_force.groups(edges)
        if len(group) > 30
        for brand in group
    }


def test_bridge_links_match_brute_force(spark, on_all_tables):
    @on_all_tables
    def check(data_dir, _):
        evidence = expected_link_evidence(data_dir)
        expected = []
        adjacency = brute_force.neighbours(evidence)
        group_by_brand = oversized_groups_by_brand(evidence)
        for (brand_a, brand_b), sku_pairs in evidence.items():
            size_a = len(
                brute_force.hop_distances(
                    adjacency, brand_a, without=(brand_a, brand_b)
                )
            )
            if (
                min(size_a, size_b := len(group_by_brand.get(brand_a, ())) - size_a)
                >= 2
            ):
                expected.append((brand_a, brand_b, size_a, size_b, len(sku_pairs)))
        assert rows(cluster_bridge_links(spark, data_dir)) == bag(expected)


def test_communities_are_connected_and_cover_oversized_groups(spark, on_all_tables):
    @on_all_tables
    def check(data_dir, _):
        edges = expected_link_evidence(data_dir)
        actual = rows(brand_communities(spark, data_dir))
        group_by_brand = oversized_groups_by_brand(edges)
        community_by_brand = {row[0]: row[3] for row in actual}
        internal_edges = [
            (a, b)
            for a, b in edges
            if a in group_by_brand and community_by_brand[a] == community_by_brand[b]
        ]
        components = brute_force.groups(
            [*internal_edges, *zip(group_by_brand, group_by_brand)]
        )
        assert actual == bag(
            (
                brand,
                min(group_by_brand[brand]),
                len(group_by_brand[brand]),
                min(component),
                len(component),
            )
            for component in components
            for brand in component
        )


def test_communities_agree_with_held_out_standard_names(spark, large_sample):
    standard_names = brute_force.standard_names(records(large_sample, "brand_master"))
    labelled_rows = [
        row
        for row in brand_communities(spark, large_sample).collect()
        if row.brand in standard_names
    ]

    def count_pairs(key):
        return sum(
            count * (count - 1) for count in Counter(map(key, labelled_rows)).values()
        )

    true_positives = count_pairs(
        lambda row: (row.community_name, standard_names[row.brand])
    )
    assert true_positives / count_pairs(lambda row: row.community_name) > 0.75
    assert true_positives / count_pairs(lambda row: standard_names[row.brand]) > 0.75


def test_cluster_audit_supports_either_side_and_registers_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        brand_master=[
            {"cluster_id": 1, "crawled_name": name, "source": "BC"} for name in "ab"
        ],
        crawled_products=[{"uuid": f"sku<>{name}", "brand": name} for name in "abx"],
        match_snapshots=[
            {"sku_uuid_a": a, "sku_uuid_b": b} for a, b in ("ab", "ax", "xb")
        ],
    )
    for either_side, expected_pairs in (
        (False, ["ab", "ax"]),
        (True, ["ab", "ax", "xb"]),
    ):
        abnormal_cluster_audit(
            spark,
            data_dir,
            output_dir=f"{tmp_path}/out",
            max_size=1,
            either_side=either_side,
        )
        assert rows(
            spark.table("abnormal_cluster_matches"), "brand_a", "brand_b"
        ) == bag(map(tuple, expected_pairs))
