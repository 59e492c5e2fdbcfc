"""Near-duplicate detection with MinHash LSH, star-shaped candidate edges and connected components.

1. Documents with identical shingle sets collapse into one *node*, identified by their smallest id.
2. Each node is compared with the centre of each of its buckets by exact Jaccard similarity. This
   gives at most one candidate pair per node and band, regardless of bucket size.
3. Two nodes in a bucket may be near duplicates even if its star didn't connect them. Only such
   nodes go through an exact prefix filter (Xiao et al., 2008), limited to cross-component pairs.

Every near-duplicate pair that shares a bucket thus ends up in one component, with no cap on
bucket size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    min_by,
    struct,
    xxhash64,
)

from cuadre.llm.minhash import SimilarityConfig
from cuadre.operators.components import connected_components
from cuadre.operators.joins import broadcast_if_few, salted_join
from cuadre.scratch import Store, checkpoint, snapshots

DEFAULT_SIMILARITY = SimilarityConfig()


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is the one
    kept. A text without words matches nothing. Rows that share an id count as one document, which
    can match on any of its texts. A row with a null id has no component and is kept.
    """
    docs = docs.select("doc_id", "text")
    with snapshots("near_duplicates") as store:
        summaries = store(
            docs.select("doc_id", similarity.summary("text").alias("set")).select(
                "doc_id", "set.*"
            )
        )
        eligible = summaries.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        nodes = store(
            eligible.groupBy("fingerprint", "buckets").agg(
                F.min("doc_id").alias("node"), count("*").alias("copies")
            )
        )
        duplicated_nodes = store(
            nodes.filter("copies > 1").select("fingerprint", "node")
        )
        exact_matches = salted_join(
            eligible, duplicated_nodes, ["fingerprint"], "doc_id", "inner"
        )

        star_edges = store(_build_star_edges(nodes, store))
        edges = store(_deduplicate_pairs(star_edges.select("node", "centre")))
        texts = store(
            _get_node_texts(store(edges.select(explode(array("*"))).distinct()), docs)
        )
        verified_edges = _verify_pairs(edges, texts, similarity).union(
            exact_matches.select("node", "doc_id")
        )
        roots = store(connected_components(verified_edges))

        unresolved = store(_find_unresolved_nodes(star_edges, roots, store))
        candidates = store(
            _find_candidate_pairs(unresolved.join(texts, "node"), similarity, store)
        )
        roots = _merge_components(
            roots, store(_verify_pairs(candidates, texts, similarity)), store
        )

        assignments = _with_root(
            summaries.selectExpr("doc_id AS node", "n_shingles"), roots
        )
        return checkpoint(
            assignments.selectExpr(
                "node AS doc_id",
                "n_shingles",
                "root AS component_id",
                "node <=> root AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each near-duplicate group.

    Ties between rows with that id are broken by a hash of the text. Rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, similarity).dropna(subset="doc_id")
    affected_ids = checkpoint(
        groups.groupBy("doc_id", "kept").count().filter("count > 1 OR NOT kept")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduped = rows.join(
        broadcast_if_few(affected_ids.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = affected_ids.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        tied_rows = rows.join(broadcast_if_few(repeated_ids), "doc_id", "left_semi")
        deduped = deduped.union(
            tied_rows.groupBy("doc_id").agg(min_by("row", xxhash64("row.text")))
        )
    return deduped.select("row.*")


def _build_star_edges(nodes: DataFrame, store: Store) -> DataFrame:
    """Return ``bucket``, ``node`` and ``centre`` for every bucket member except the centre.

    The centre is the member with the most collisions across all bands. Among variants of one text
    this is the least modified one, which most of the others match.
    """
    members = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = store(members.groupBy("bucket").count().filter("count > 1"))
    colliding = store(salted_join(members, bucket_sizes, ["bucket"], "node", "inner"))
    collision_counts = colliding.groupBy("node").agg(
        F.sum(col("count") - 1).alias("meetings")
    )
    centres = (
        colliding.join(collision_counts, "node")
        .groupBy("bucket")
        .agg(expr("min_by(node, struct(-meetings, node)) AS centre"))
    )
    star_edges = salted_join(colliding, store(centres), ["bucket"], "node", "inner")
    return star_edges.filter("node <> centre").select("bucket", "node", "centre")


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    cols = pairs.columns
    return pairs.select(
        least(*cols).alias("low"), greatest(*cols).alias("high")
    ).distinct()


def _get_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    node_ids = broadcast_if_few(nodes.toDF("node"))
    return docs.toDF("node", "text").join(node_ids, "node", "left_semi").distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the similarity threshold. Salting avoids skew from large stars."""
    with_low_text = salted_join(
        pairs, texts.toDF("low", "low_text"), ["low"], "high", "inner"
    )
    with_texts = salted_join(
        with_low_text,
        texts.toDF("high", "high_text"),
        ["high"],
        "low",
        "inner",
        keys=pairs,
    )
    return with_texts.filter(similarity.linked("low_text", "high_text")).select(
        "low", "high"
    )


def _with_root(df: DataFrame, roots: DataFrame, node_col: str = "node") -> DataFrame:
    joined = df.join(roots.toDF(node_col, "root"), node_col, "left")
    return joined.withColumn("root", coalesce("root", node_col))


def _find_unresolved_nodes(
    star_edges: DataFrame, roots: DataFrame, store: Store
) -> DataFrame:
    """Return ``node`` and ``root`` for each bucket whose non-centre members span components."""
    assignments = store(_with_root(star_edges.select("bucket", "node"), roots))
    mixed_buckets = (
        assignments.groupBy("bucket")
        .agg(expr("min(root) < max(root) AS mixed"))
        .filter("mixed")
    )
    members = salted_join(
        assignments, store(mixed_buckets), ["bucket"], "node", "inner"
    )
    return members.select("node", "root").distinct()


def _find_candidate_pairs(
    texts: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Return a superset of the cross-component near-duplicate pairs, using a prefix filter.

    Such a pair can only share shingles that occur in multiple components. With those ordered
    globally, rarest first, ``overlap`` is bounded by how many each node has left from the first
    shared one. A node with too much unique text thus yields no candidates, even if it shares a
    passage with others.
    """
    percent = similarity.percent
    shingle_sets = store(
        texts.select("node", "root", similarity.shingles("text").alias("set"))
    )
    postings = shingle_sets.selectExpr("*", "size(set) + 0L AS size").selectExpr(
        "node", "root", "size", "explode(set) AS shingle"
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(count("*").alias("uses"), expr("min(root) < max(root) AS contested"))
        .filter("contested")
    )
    sorted_shingles = (
        salted_join(postings, store(shared_shingles), ["shingle"], "node", "inner")
        .groupBy("node", "root", "size")
        .agg(
            expr(
                "sort_array(collect_list(struct(uses, shingle)), false).shingle AS commonest"
            )
        )
    )
    # A near-duplicate pair shares at least ``percent`` percent of each shingle set.
    prefixes = store(
        sorted_shingles.selectExpr(
            "node", "root", "size", "posexplode(commonest) AS (place, shingle)"
        )
        .selectExpr("shingle", "node", "root", "size", "place + 1L AS overlap")
        .filter(f"100 * overlap >= {percent} * size")
    )
    index_prefixes = prefixes.filter(
        f"{100 + percent} * overlap >= {2 * percent} * size"
    ).toDF("shingle", "other", "other_root", "other_size", "other_overlap")
    overlap_filter = f"{100 + percent} * least(overlap, other_overlap) >= {percent} * (size + other_size)"

    # Join against per-component bounds first to avoid generating pairs within a component.
    component_bounds = index_prefixes.groupBy("shingle", "other_root").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_overlap").alias("other_overlap"),
    )
    candidates = (
        salted_join(prefixes, component_bounds, ["shingle"], "node", "inner")
        .filter(f"root <> other_root AND {overlap_filter}")
        .drop("other_size", "other_overlap")
    )
    pairs = salted_join(
        index_prefixes, candidates, ["shingle", "other_root"], "other", "inner"
    )
    return _deduplicate_pairs(
        pairs.filter(f"other_size <= size AND {overlap_filter}").select("node", "other")
    )


def _merge_components(roots: DataFrame, edges: DataFrame, store: Store) -> DataFrame:
    """Merge the components connected by ``edges`` and return the updated roots."""
    if edges.isEmpty():
        return roots
    with_low_root = _with_root(edges, roots, "low").withColumnRenamed(
        "root", "low_root"
    )
    component_edges = _with_root(with_low_root, roots, "high").select(
        "low_root", "root"
    )
    root_mapping = store(connected_components(component_edges))
    remapped = salted_join(
        roots, root_mapping.toDF("root", "new_root"), ["root"], "node"
    )
    return store(
        remapped.select("node", coalesce("new_root", "root").alias("root")).union(
            root_mapping
        )
    )
