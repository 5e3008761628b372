"""Jobs that build the brand graph, with brands as vertices and product matches as edges."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from brandweave.entities.dictionary import get_dictionary_names
from brandweave.entities.links import (
    BRAND_COLUMNS,
    HAS_BOTH_BRANDS,
    get_distinct_brands,
    build_links_via_products,
    compute_symmetric_pair_weights,
    normalize_match_brands,
)
from brandweave.entities.master import get_master_names
from brandweave.entities.matches import join_on_both_sides, flag_known_sides
from brandweave.entities.products import get_product_brands
from brandweave.functions.keys import explode_both_directions
from brandweave.operators.components import connected_components
from brandweave.operators.numbering import number_rows
from brandweave.operators.relational import skew_aware_join
from brandweave.schemas import LONG, TEXT, build_schema
from brandweave.sources.files import replace_parquet
from brandweave.sources.tables import FEED_COLUMNS, Data, read_table, read_tables
from brandweave.sources.versions import IncrementalTable
from brandweave.workspace import materialize, resolve_output_folder, run_concurrently

BRANDS_PER_PAGE = 10_000


def get_vertex_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    """Return the vertex table maintained by `vertex_id_extend`."""
    return IncrementalTable(
        spark, f"{output_dir}/vertices", build_schema(id=LONG, brand=TEXT)
    )


def brand_graph_job(
    spark: SparkSession, data: Data, *, output_dir: str | None = None
) -> DataFrame:
    """Assign each matched brand in the crawl an id, a list of stores and a connected component.

    Writes the `matches` enriched with brands and stores, the labelled `vertices`, and each component's member list in
    `groups`. Components too large for one list are paginated.
    """
    snapshots, crawls = read_tables(
        spark, data, "match_snapshots", "crawled_products", without=FEED_COLUMNS
    )
    listings, pairs = run_concurrently(
        spark,
        partial(
            materialize,
            crawls.select("uuid", "brand", "store_name").dropna().distinct(),
        ),
        partial(materialize, snapshots.select("uuid_a", "uuid_b").distinct()),
    )
    edges, matched_listings = build_links_via_products(pairs, listings, "uuid")
    stores = matched_listings.groupBy("brand").agg(
        sort_array(collect_set("store_name")).alias("source_store_list")
    )
    components = connected_components(edges, *BRAND_COLUMNS).toDF(
        "brand", "least_brand", "component_size"
    )
    brands_with_ids = number_rows(components, ["brand"], "id", 0)
    component_ids = brands_with_ids.filter("brand = least_brand").selectExpr(
        "least_brand", "id AS component"
    )
    vertices = skew_aware_join(
        brands_with_ids.join(stores, "brand"), component_ids, "least_brand"
    )

    folder = resolve_output_folder(spark, output_dir, "brand_graph_job")
    columns = ("id", "brand", "source_store_list", "component", "component_size")
    vertices, _ = run_concurrently(
        spark,
        partial(replace_parquet, vertices.select(*columns), f"{folder}/vertices"),
        partial(
            replace_parquet,
            join_on_both_sides(pairs, listings, "uuid"),
            f"{folder}/matches",
        ),
    )
    page = pmod(xxhash64("id"), ceil(col("component_size") / BRANDS_PER_PAGE)).alias(
        "page"
    )
    pages = vertices.groupBy("component", page).agg(
        expr("sort_array(collect_list(struct(id, brand))) AS members")
    )
    member_lists = pages.selectExpr(
        "component", "page", "members.brand AS brands", "members.id AS brand_ids"
    )
    replace_parquet(member_lists, f"{folder}/groups")
    return vertices


def brand_edge_list(spark: SparkSession, data: Data) -> DataFrame:
    """List the staged matches' brand edges in both directions, flagging those with both endpoints in the dictionary."""
    matches, crawled_brands = read_tables(
        spark, data, "staged_matches", "crawled_brands"
    )
    edges = (
        normalize_match_brands(matches)
        .select(explode_both_directions(*BRAND_COLUMNS, BRAND_COLUMNS))
        .distinct()
    )
    flagged = flag_known_sides(edges, get_dictionary_names(crawled_brands), "brand")
    return flagged.selectExpr(
        "brand_a AS src", "brand_b AS dst", "known_a AND known_b AS accepted"
    )


def weighted_brand_pairs(spark: SparkSession, data: Data) -> DataFrame:
    """Weight each brand pair by its number of distinct product matches across all snapshots."""
    snapshots, products = read_tables(spark, data, "match_snapshots", "product_dim")
    return compute_symmetric_pair_weights(snapshots, get_product_brands(products))


def brand_edges_by_id(spark: SparkSession, data: Data) -> DataFrame:
    """Encode staged matches as numeric edges for graph tools: each directed edge and its reverse, with the match count."""
    matches = read_table(spark, data, "staged_matches").filter(HAS_BOTH_BRANDS)
    edges = materialize(
        matches.groupBy(*BRAND_COLUMNS).agg(count("*").alias("match_count"))
    )
    encoded = join_on_both_sides(
        edges, number_rows(get_distinct_brands(edges), ["brand"], "id", 0), "brand"
    )
    return encoded.selectExpr(
        "stack(2, id_a, id_b, false, id_b, id_a, true) AS (src, dst, mirrored)",
        "match_count",
    )


def brand_neighbours(spark: SparkSession, data: Data) -> DataFrame:
    """Build each brand's adjacency list of directly matched brands.

    Pairs are deduplicated first, so the cost of collecting a hub's list is bounded by its degree.
    """
    pairs = _get_neighbour_pairs(read_table(spark, data, "staged_matches"))
    return pairs.groupBy("brand").agg(
        sort_array(collect_list("neighbour")).alias("neighbours"),
        count("*").alias("degree"),
    )


def brand_neighbour_pages(
    spark: SparkSession, data: Data, *, page_size: int = 20
) -> DataFrame:
    """Paginate each brand's sorted adjacency list, starting at page 1, to support brands of any degree.

    Pages come from one distributed row numbering of all pairs, so no task or row has to hold a hub's entire list.
    """
    if page_size < 1:
        raise ValueError(f"a page needs room for at least one name, not {page_size}")
    pairs = _get_neighbour_pairs(read_table(spark, data, "staged_matches"))
    pairs = number_rows(pairs, ["brand", "neighbour"], "number", 0)
    brand_stats = pairs.groupBy("brand").agg(
        F.min("number").alias("first"), count("*").alias("degree")
    )
    return (
        skew_aware_join(pairs, brand_stats, "brand")
        .groupBy("brand", expr(f"(number - first) DIV {page_size} + 1 AS page"))
        .agg(
            sort_array(collect_list("neighbour")).alias("neighbours"),
            F.max("degree").alias("degree"),
        )
    )


def vertex_id_extend(
    spark: SparkSession, data: Data, *, output_dir: str | None = None
) -> DataFrame:
    """Assign the next available vertex ids to new brands in the staged matches, preserving existing ids.

    The first run seeds the vertex table from the brand master. `is_new` flags the new brands added by this run.
    """
    master, matches = read_tables(spark, data, "brand_master", "staged_matches")
    table = get_vertex_table(
        spark, resolve_output_folder(spark, output_dir, "vertex_id_extend")
    )
    if not table.changes.has(0):
        table.append(
            0, number_rows(get_master_names(master).toDF("brand"), ["brand"], "id", 0)
        )
    existing = table.read()
    new_vertices = number_rows(
        get_distinct_brands(matches).join(existing, "brand", "anti"),
        ["brand"],
        "id",
        existing.count(),
    )
    version = table.changes.next_version()
    table.append(version, new_vertices)
    new_vertices = table.changes.read(version).select("id", "brand", lit(True))
    return existing.withColumn("is_new", lit(False)).union(new_vertices)


def _get_neighbour_pairs(matches: DataFrame) -> DataFrame:
    return (
        matches.filter(HAS_BOTH_BRANDS)
        .select(explode_both_directions(*BRAND_COLUMNS, ("brand", "neighbour")))
        .distinct()
    )
