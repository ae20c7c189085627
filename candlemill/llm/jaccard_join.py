"""Exact self-join of texts on the Jaccard similarity of their word shingles, using a token-group matrix.

The matrix follows Li et al., "LES3: Learning-based Exact Set Similarity Search" (2021). Similar texts are grouped,
and the matrix records which tokens occur in each group's union. A query's overlap with the union is an upper bound on
its overlap with any member, so most groups are pruned. The matrix is used in two forms:

1. By token, as an inverted index of each text's rarest tokens. A self-join bounds the overlap of any two groups.
2. By group, as full token unions of the remaining candidate groups. Each query is checked against the union first,
   and exact similarities with the members are computed only if it passes that bound.

Identical sets are deduplicated first, groups have a bounded size, and verification emits a spanning forest rather
than pairs. A dense cluster of near-duplicates is first linked to one hub group, which avoids generating redundant
group pairs within the cluster. Shingles are compared by length and a 58-bit hash.
"""

import operator
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.columns import text_or_empty
from candlemill.llm.key_filter import split_by_bloom_filter
from candlemill.llm.shingles import Similarity, build_shingle_profiles
from candlemill.llm.tasks import large_row_udf
from candlemill.llm.token_groups import (
    LINKS_TYPE,
    GROUP_SCHEMA,
    group_links,
    pack_group,
)
from candlemill.operators.components import find_connected_components
from candlemill.operators.keys import skew_aware_join, unique_column_name
from candlemill.workspace import stage_as_parquet, stage_with_cleanup

GROUP_SIZE = 256
_TOKENS_PER_GROUP = 200_000

# A token is hot if more than this many groups have it among their rarest tokens.
_HOT_TOKEN_THRESHOLD = 8

# Approximate number of groups per salt when pairing the groups that share a token.
_GROUPS_PER_SALT = 64

# Bounds are computed in doubles, so they are widened by more than the rounding error.
_ROUNDING_MARGIN = 0.001


def _assign_groups(profiles: DataFrame, group_size: int) -> tuple[DataFrame, DataFrame]:
    """Return the profiles with their ``group``, and one member row per distinct set with its minimum id and ``weight``.

    The weight is the set's distinct id count. Each family forms one group, or is split into several if too large.
    """
    sets = profiles.groupBy("fingerprint", "family", "size")
    sets = stage_as_parquet(
        sets.agg(F.min("id").alias("id"), F.count_distinct("id").alias("weight"))
    )
    n_parts = F.ceil(
        F.greatest(F.count("*") / group_size, F.sum("size") / _TOKENS_PER_GROUP)
    )
    large_families = stage_as_parquet(
        sets.groupBy("family").agg(n_parts.alias("parts")).filter(F.col("parts") > 1)
    )
    group_id = F.xxhash64("family", F.pmod(F.xxhash64("fingerprint"), "parts"))

    def with_group(df: DataFrame) -> DataFrame:
        return skew_aware_join(
            df, large_families, ["family"], "left", ["id"]
        ).withColumn("group", group_id)

    return with_group(profiles), stage_as_parquet(
        with_group(sets).select("fingerprint", "id", "weight", "group")
    )


def _cell_struct() -> Column:
    return F.struct("group", "low", "high")


def _build_inverted_index(grouped: DataFrame) -> DataFrame:
    """Build an inverted index of the tokens that multiple groups have among their rarest.

    Each row has a ``token`` and ``group``, the size range of the group's sets containing that token (``low`` and
    ``high``), the number of groups with the token (``holders``), and the cell of the first such group (``hub``).
    """
    entries = grouped.select(
        "*", F.posexplode(F.array("rare", "frequent")).alias("is_frequent", "tokens")
    )
    # Frequent tokens have long posting lists. Assume they are shared and salt their rows to avoid skew.
    entries = entries.select(
        "group",
        F.col("size").cast("int"),
        F.when(F.col("is_frequent") == 1, F.hash("id")).alias("apart"),
        F.explode("tokens").alias("token"),
    )
    token_window = Window.partitionBy("token", "apart")
    is_shared = (
        F.min("group").over(token_window) < F.max("group").over(token_window)
    ) | F.col("apart").isNotNull()
    cells = (
        entries.withColumn("is_shared", is_shared)
        .filter("is_shared")
        .groupBy("token", "group")
    )
    cells = stage_as_parquet(
        cells.agg(F.min("size").alias("low"), F.max("size").alias("high"))
    )
    token_stats = cells.groupBy("token").agg(
        F.count("*").alias("holders"), F.min(_cell_struct()).alias("hub")
    )
    return stage_as_parquet(
        skew_aware_join(cells, token_stats.filter(F.col("holders") > 1), ["token"])
    )


def _order_cell_pair(left: Column, right: Column) -> list[Column]:
    """Return two cells in ascending order as ``first`` and ``second``."""
    return [
        F.least(left, right).alias("first"),
        F.greatest(left, right).alias("second"),
    ]


def _join_on_shared_tokens(cells: DataFrame) -> DataFrame:
    """Return a row per token and pair of groups sharing it, unless both lie entirely in the same ``component``.

    Only groups outside the token's ``main`` component probe the index, so no pairs are generated within it.
    """
    n_salts = F.ceil(F.col("holders") / _GROUPS_PER_SALT)
    is_outside = ~F.coalesce(F.col("component") == F.col("main"), F.lit(False))
    cell_cols = [
        "token",
        _cell_struct().alias("cell"),
        "component",
        is_outside.alias("is_outside"),
    ]
    probe_side = cells.filter(is_outside).select(
        *cell_cols, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("salt")
    )
    index_side = cells.select(*cell_cols, F.pmod("group", n_salts).alias("salt"))
    return (
        probe_side.alias("a")
        .join(index_side.alias("b"), ["token", "salt"])
        .filter(
            ~F.col("b.is_outside") | (F.col("a.cell.group") < F.col("b.cell.group"))
        )
        .filter(F.coalesce(F.col("a.component") != F.col("b.component"), F.lit(True)))
        .select(*_order_cell_pair(F.col("a.cell"), F.col("b.cell")))
    )


def _filter_candidate_pairs(
    token_matches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the group pairs that share enough of their rarest tokens for two of their sets to reach the threshold.

    At threshold t, sets of sizes n >= m need m >= t n and an overlap of t (n + m) / (1 + t), of which less than t n
    lies outside the rarest tokens.
    """
    t = operator.truediv(*similarity.ratio)

    def passes_size_filter(smaller: str, larger: str) -> Column:
        return F.col(f"{smaller}.high") + _ROUNDING_MARGIN >= t * F.col(f"{larger}.low")

    def min_overlap(smaller: str, larger: str) -> Column:
        n = F.max(f"{larger}.high").cast("double")
        m = F.min(f"{smaller}.low")
        return t * (n + m) / (1 + t) - t * n

    size_filtered = token_matches.filter(
        passes_size_filter("first", "second") & passes_size_filter("second", "first")
    )
    pairs = size_filtered.groupBy(
        F.col("first.group").alias("group"), F.col("second.group").alias("other")
    )
    has_min_overlap = F.count("*") + _ROUNDING_MARGIN >= F.least(
        min_overlap("first", "second"), min_overlap("second", "first")
    )
    return pairs.agg(has_min_overlap.alias("enough")).filter("enough").drop("enough")


def _explode_pair_groups(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("group", "other")).alias("group"))


def _build_token_unions(
    texts: DataFrame, members: DataFrame, groups: DataFrame, similarity: Similarity
) -> DataFrame:
    """Build the token ``union`` of each given group, recording which members contain each token."""
    selected_members = stage_as_parquet(
        members.join(groups.distinct(), "group", "left_semi").select(
            "id", "weight", "group"
        )
    )
    texts, _ = split_by_bloom_filter(texts, selected_members, "id")
    member = F.struct("id", "weight", "text")
    grouped_texts = (
        texts.join(selected_members, "id")
        .groupBy("group")
        .agg(F.collect_set(member).alias("members"))
    )
    pack_udf = large_row_udf(partial(pack_group, similarity=similarity), GROUP_SCHEMA)
    return stage_as_parquet(
        grouped_texts.select("group", pack_udf("members").alias("union"))
    )


def _verify_group_pairs(
    unions: DataFrame, pairs: DataFrame, similarity: Similarity, within: bool
) -> DataFrame:
    """Return the verified links between paired groups and, if ``within`` is set, also those within each group."""
    paired, _ = split_by_bloom_filter(unions, _explode_pair_groups(pairs), "group")
    with_other = skew_aware_join(pairs, paired.toDF("other", "other_union"), ["other"])
    union_pairs = skew_aware_join(
        with_other, paired, ["group"], spread_by=["other"]
    ).select("union", "other_union")
    if within:
        union_pairs = union_pairs.unionByName(
            unions.filter(F.size("union.ids") > 1).select("union"),
            allowMissingColumns=True,
        )
    links_udf = large_row_udf(partial(group_links, similarity=similarity), LINKS_TYPE)
    return stage_as_parquet(
        union_pairs.select(F.inline(links_udf("union", "other_union")))
    )


def _find_connected_components(links: DataFrame) -> DataFrame:
    return find_connected_components(
        links.select("id", "root").filter(F.col("id") != F.col("root"))
    ).toDF("id", "parent")


def _with_components(
    cells: DataFrame, members: DataFrame, links: DataFrame
) -> DataFrame:
    """Add each group's ``component`` (null if it spans several) and each token's most common component (``main``)."""
    member_components = members.join(cells.select("group").distinct(), "group").join(
        _find_connected_components(links), "id", "left"
    )
    root = F.coalesce("parent", "id")
    group_components = member_components.groupBy("group").agg(
        F.when(F.min(root) == F.max(root), F.min(root)).alias("component")
    )
    cells = stage_as_parquet(skew_aware_join(cells, group_components, ["group"]))
    counts = cells.groupBy("token", "component").agg(
        F.count("component").alias("groups")
    )
    main_components = counts.groupBy("token").agg(
        F.max(F.struct("groups", "component"))["component"].alias("main")
    )
    return stage_as_parquet(skew_aware_join(cells, main_components, ["token"]))


def _find_links(
    texts: DataFrame,
    members: DataFrame,
    cells: DataFrame,
    similarity: Similarity,
    count_links: bool,
) -> DataFrame:
    """Return ``id``-``root`` edges spanning the similarity graph. ``n_links`` is complete only with ``count_links``."""
    is_hot = F.lit(False) if count_links else F.col("holders") > _HOT_TOKEN_THRESHOLD
    null_id = F.lit(None).cast("long")
    hot_cells = cells.filter(is_hot)
    token_matches = _join_on_shared_tokens(
        cells.filter(~is_hot).withColumns({"component": null_id, "main": null_id})
    )
    hub_matches = hot_cells.filter(F.col("group") != F.col("hub.group"))
    hub_matches = hub_matches.select(*_order_cell_pair(F.col("hub"), _cell_struct()))
    pairs = stage_as_parquet(
        _filter_candidate_pairs(token_matches.union(hub_matches), similarity)
    )

    multi_member_groups = (
        members.groupBy("group").count().filter(F.col("count") > 1).select("group")
    )
    links = _verify_group_pairs(
        _build_token_unions(
            texts,
            members,
            multi_member_groups.union(_explode_pair_groups(pairs)),
            similarity,
        ),
        pairs,
        similarity,
        within=True,
    )
    if hot_cells.isEmpty():
        return links

    cross_component_matches = _join_on_shared_tokens(
        _with_components(hot_cells, members, links)
    )
    remaining_pairs = stage_as_parquet(
        _filter_candidate_pairs(
            token_matches.union(cross_component_matches), similarity
        ).join(pairs, pairs.columns, "left_anti")
    )
    if remaining_pairs.isEmpty():
        return links
    return links.union(
        _verify_group_pairs(
            _build_token_unions(
                texts, members, _explode_pair_groups(remaining_pairs), similarity
            ),
            remaining_pairs,
            similarity,
            within=False,
        )
    )


def _linked(
    texts: DataFrame, similarity: Similarity, count_links: bool, group_size: int
) -> DataFrame:
    profiles = build_shingle_profiles(texts, similarity)
    can_link = F.col("id").isNotNull() & (F.col("size") > 0)
    grouped, members = _assign_groups(profiles.filter(can_link), group_size)
    links = _find_links(
        texts, members, _build_inverted_index(grouped), similarity, count_links
    )

    representatives = members.select(
        "fingerprint", F.col("id").alias("root"), (F.col("weight") - 1).alias("copies")
    )
    nodes = profiles.select(
        "id", "size", F.when(can_link, F.col("fingerprint")).alias("fingerprint")
    )
    nodes = stage_as_parquet(
        skew_aware_join(nodes, representatives, ["fingerprint"], "left", ["id"]).drop(
            "fingerprint"
        )
    )
    components = _find_connected_components(
        links.select("id", "root").union(nodes.select("id", "root"))
    )
    component_id = F.coalesce("parent", "id").alias("component_id")
    output_cols = [F.col("id"), F.col("size").alias("n_shingles"), component_id]
    if count_links:
        link_counts = links.groupBy(F.col("id").alias("root")).agg(
            F.sum("n_links").alias("n_links")
        )
        nodes = skew_aware_join(nodes, link_counts, ["root"], "left").fillna(
            0, ["copies", "n_links"]
        )
        output_cols.append((F.col("copies") + F.col("n_links")).alias("n_links"))
    return nodes.join(components, "id", "left").select(*output_cols)


def cluster_similar_documents(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    count_links: bool = False,
    group_size: int = GROUP_SIZE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Each text is represented by its set of word shingles after ASCII lowercasing. A text shorter than a shingle counts
    as one shingle. Null and empty texts have an empty set and are never linked. Rows with a null id are never linked
    and get a null component. Rows that share an id count as one document. Texts are not truncated, and the threshold
    is inclusive. Other columns are ignored, and empty input gives empty output.

    ``count_links`` adds ``n_links``, the number of directly linked documents. This requires comparing all pairs of
    groups within a dense cluster of near-duplicates.
    """
    texts = docs.select(
        F.col(doc_id).cast("long").alias("id"), text_or_empty(text).alias("text")
    )
    clustered = stage_with_cleanup(
        docs.sparkSession, lambda: _linked(texts, similarity, count_links, group_size)
    )
    return clustered.withColumnRenamed("id", doc_id)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id per component, preserving all columns. Unlinked rows are kept.

    Only rows that might be dropped are shuffled.
    """
    clustered = cluster_similar_documents(
        docs, similarity, doc_id=doc_id, text=text
    ).dropna(subset=doc_id)
    key_col, keep_col, rank_col = (
        unique_column_name(name, docs) for name in ("id", "stays", "place")
    )
    id_counts = clustered.groupBy(
        F.col(doc_id).alias(key_col),
        (F.col(doc_id) == F.col("component_id")).alias(keep_col),
    ).count()
    duplicate_ids = stage_as_parquet(
        id_counts.filter(~F.col(keep_col) | (F.col("count") > 1)).drop("count")
    )
    candidates, unique_docs = split_by_bloom_filter(
        docs.withColumn(key_col, F.col(doc_id).cast("long")), duplicate_ids, key_col
    )
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(F.xxhash64(text))
    )
    ranked = candidates.join(
        duplicate_ids.filter(~F.col(keep_col)), key_col, "left_anti"
    ).withColumn(rank_col, row_number)
    return unique_docs.unionByName(
        ranked.filter((F.col(rank_col) == 1) | F.col(key_col).isNull()).drop(rank_col)
    ).drop(key_col)
