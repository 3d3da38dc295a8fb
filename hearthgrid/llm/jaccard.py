"""Group near-duplicate documents with an exact Jaccard self-join on word shingles, using parity sketches.

1. Build a sketch for each text. Deduplicate documents with identical shingle sets, regardless of the number of copies.
2. Count the block keys of all sketches. A set with more unshared keys than allowed differences cannot have a match,
   which prunes nearly all sets. Prefix filtering keeps just enough of each remaining set's rarest keys to find all its
   matches, so a passage shared by a third of the corpus generates no candidate pairs.
3. Cluster the sets connected by keys, and partition each cluster into packs of bounded size. Within a pack, filter
   pairs that share a key by Hamming distance, then verify them exactly.
4. Replicate each cluster's most central set to all its packs, and compare groups from different packs through one
   representative each. This links very large families of near-duplicates in linear time.
5. A set can match another family only through shingles that occur in that family. Compare only the sets with enough
   overlap against that family's packs, two packs per task.

Tasks return one edge per set rather than all matching pairs. Candidates are never capped or sampled.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from hearthgrid.llm.parity_sketch import Pack, SimilarityRule
from hearthgrid.llm.tables import read_table_parallel
from hearthgrid.operators.components import connected_components, with_components
from hearthgrid.operators.joins import Lookup, with_group_totals
from hearthgrid.operators.partitioning import repartition_by_keys
from hearthgrid.operators.ranking import first_rows
from hearthgrid.scratch import (
    StagedResult,
    materialize,
    materialize_and_cleanup,
    shuffles_discarded,
    small_batches,
    stage,
)

# Approximate limits on the number of sets and the total number of shingles per pack.
PACK_SETS = 400
MAX_SHINGLES_PER_PACK = 2_000_000
HOT_KEY_THRESHOLD = 200
# Batch size for sending texts to Python. The JVM and Python each hold several off-heap copies of a batch.
TEXT_BATCH_SIZE = "4m"
STRICT_SIMILARITY = SimilarityRule(shingle_words=4, percent=85)

SKETCH_COLUMNS = {
    "doc_id": pa.int64(),
    "n_shingles": pa.int64(),
    "set_digest": pa.binary(),
    "bands": pa.list_(
        pa.struct(
            {
                "band": pa.int32(),
                "differences": pa.int32(),
                "keys": pa.list_(pa.int64()),
            }
        )
    ),
}
# A family is a group that fills at least this fraction of a pack. The cluster's other sets are labelled REST.
FAMILY_SHARE, REST = 0.25, -1
# Flags stored in the low bits of a pack ID. Packs that share a flag do not need to be compared.
ON_ONE_SIDE = 1
ON_OTHER_SIDE = 2
IS_LOOSE = 4
MARK_BITS = 3


def _build_sketches(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Compute each text's shingle count and set digest, plus the keys and maximum allowed `differences` per band."""
    schema = pa.schema(SKETCH_COLUMNS)

    def build_sketch(doc_id: pa.Scalar, text: pa.Scalar) -> tuple:
        size = len(shingles := rule.shingles(text.as_py() or b""))
        bands = [
            (band, rule.most_differences(size, band), rule.keys(shingles, band))
            for band in rule.bands(size)
        ]
        return doc_id.as_py(), size, xxh3_128_digest(shingles), bands

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                list(zip(*map(build_sketch, batch["doc_id"], batch["text"]))),
                schema=schema,
            )

    return texts.mapInArrow(sketch_batches, from_arrow_schema(schema))


def _count_unshared_values(
    rows: DataFrame, owner: Sequence[str], values: Column
) -> DataFrame:
    """Count the `values` unique to each `owner` as `private`, omitting owners that have none."""
    by_value = rows.select(*owner, explode(values).alias("value")).groupBy("value")
    value_counts = by_value.agg(
        count("*").alias("holders"), *(F.min(name).alias(name) for name in owner)
    )
    return (
        value_counts.where(col("holders") == 1)
        .groupBy(*owner)
        .agg(count("*").alias("private"))
    )


def _filter_by_shared_keys(sketches: DataFrame) -> DataFrame:
    """Keep the sketches whose number of unshared keys does not exceed their allowed `differences`."""
    id_cols = ["doc_id", "band"]
    unshared_counts = _count_unshared_values(sketches, id_cols, col("keys"))
    sketch_stats = sketches.select(*id_cols, "differences").join(
        unshared_counts, id_cols, "left"
    )
    candidates = sketch_stats.where(zeroifnull("private") <= col("differences")).select(
        *id_cols
    )
    return Lookup.of(candidates).join_even(sketches, id_cols, "left_semi")


def _with_rarest_keys(sketches: DataFrame) -> DataFrame:
    """Assign each sketch a `node` ID and keep only the shared keys among its `differences` + 1 rarest keys.

    `anchors` holds the minimum node ID for each retained key. `private` counts the keys unique to the node.
    """
    nodes = materialize(sketches.withColumn("node", monotonically_increasing_id()))
    node_keys = nodes.select("node", explode("keys").alias("key"))
    aggs = {"holders": count("*"), "anchor": F.min("node")}
    key_stats = node_keys.groupBy("key").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    # To avoid skew, look up aggregates for hot keys and salt their rows by node. Aggregate other keys over a window.
    joined = Lookup.of(key_stats.where(col("holders") > HOT_KEY_THRESHOLD)).join(
        node_keys, ["key"], "left"
    )
    key_window = Window.partitionBy("key", when(isnotnull("holders"), col("node")))
    with_stats = joined.withColumns(
        {name: coalesce(name, agg.over(key_window)) for name, agg in aggs.items()}
    )
    shared_by_node = with_stats.where(col("holders") > 1).groupBy("node")
    ranked = shared_by_node.agg(
        sort_array(collect_list(struct("holders", "key", "anchor"))).alias("ranked")
    )
    node_stats = nodes.withColumn("keys", F.size("keys")).join(ranked, "node")
    n_unshared = col("private")
    max_diffs = col("differences")
    candidates = node_stats.withColumn("private", col("keys") - F.size("ranked")).where(
        n_unshared <= max_diffs
    )
    rarest = F.slice("ranked", 1, max_diffs + 1 - n_unshared)
    return candidates.withColumns(
        {"keys": rarest["key"], "anchors": array_distinct(rarest["anchor"])}
    ).drop("ranked")


def _assign_clusters(nodes: DataFrame, texts: DataFrame) -> StagedResult:
    """Stage each node with its text, the `centre` identifying its cluster, and the cluster's number of `packs`."""
    nodes_df = materialize(nodes)
    clusters = connected_components(
        nodes_df.select(explode("anchors").alias("a"), col("node").alias("b"))
    )
    centre = F.min(struct("private", "node"))["node"].alias("centre")
    members = with_group_totals(
        nodes_df.drop("anchors").join(clusters, "node"),
        ["component"],
        centre,
        _required_pack_count(),
    )
    candidate_texts = Lookup.of(nodes_df.select("doc_id")).join_even(
        texts, ["doc_id"], "left_semi"
    )
    return stage(
        candidate_texts.join(members.drop("component"), "doc_id"),
        most_packs=F.max("packs"),
    )


def _required_pack_count() -> Column:
    return ceil(
        greatest(count("*") / PACK_SETS, F.sum("n_shingles") / MAX_SHINGLES_PER_PACK)
    ).alias("packs")


def _compare(tiles: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Link matching nodes per `centre` and `tile`, returning each node's original `group` and its `merged` group."""

    def link_tile(tile: pa.Table) -> pa.Table:
        shingle_sets = [rule.shingles(text.as_py()) for text in tile["text"]]
        pack = Pack.of(
            shingle_sets, tile["band"][0].as_py(), rule, tile["group"].to_numpy()
        )
        merged = pack.link_by_keys(tile["keys"].to_pylist())
        return tile.select(["centre", "node", "group"]).append_column(
            "merged", pa.array(merged)
        )

    partitioned = repartition_by_keys(
        tiles.select("centre", "tile", "node", "group", "band", "keys", "text"),
        "centre",
        "tile",
    )
    return partitioned.groupBy("centre", "tile").applyInArrow(
        link_tile, "centre bigint, node bigint, group bigint, merged bigint"
    )


def _link_within_packs(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    all_packs = sequence(lit(0), col("packs") - 1)
    assigned_pack = array(pmod(xxhash64("doc_id"), col("packs")))
    tile = explode(
        when(col("node") == col("centre"), all_packs).otherwise(assigned_pack)
    )
    return _compare(
        members.withColumn("group", col("doc_id")).withColumn("tile", tile), rule
    )


def _link_between_groups(
    members: DataFrame, linked: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Extend `linked` by repacking and linking one representative per group, while each round halves their count.

    Singletons are included only in clusters with a mean group size of at least 2.
    """
    results, prev_count = [linked], math.inf
    while True:
        sizes = results[-1].groupBy("centre", col("merged").alias("doc_id")).count()
        groups = with_group_totals(sizes, ["centre"], avg("count").alias("mean")).where(
            "count > 1 OR mean >= 2"
        )
        representatives = members.drop("packs").join(
            groups, ["centre", "doc_id"], "left_semi"
        )
        staged = stage(
            with_group_totals(representatives, ["centre"], _required_pack_count()),
            most_packs=F.max("packs"),
        )
        if 2 * staged.count > prev_count:
            break
        results.append(materialize(_link_within_packs(staged.rows, rule)))
        if (staged.metrics["most_packs"] or 0) <= 1:
            break
        prev_count = staged.count
    return reduce(DataFrame.unionByName, results)


def _links(linked: DataFrame) -> DataFrame:
    return linked.selectExpr("merged AS a", "group AS b").where("a <> b")


def _with_families(
    members: DataFrame, linked: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Add each node's known connected `group` and its `family`, which is a representative node ID or REST.

    Groups containing a cluster's centre form one family. Other families are computed only if they could fill a pack.
    """
    centre_groups = Lookup.of(
        linked.where("node = centre")
        .selectExpr("centre", "merged", "group AS core")
        .distinct()
    )
    nodes = members.select("centre", "node", "doc_id")
    joined = centre_groups.join(
        linked.join(nodes, ["centre", "node"]), ["centre", "merged"], "left"
    )
    assignments = joined.groupBy("node", "doc_id").agg(
        F.min(coalesce("core", "merged")).alias("group"),
        F.min(when(isnotnull("core"), col("centre")).otherwise(REST)).alias("family"),
    )
    families = stage(
        assignments, linked_apart=count_if(expr(f"family = {REST} AND group <> doc_id"))
    )
    if families.metrics["linked_apart"] > PACK_SETS:
        labelled = with_components(
            nodes, "doc_id", _links(_link_between_groups(members, linked, rule))
        )
        family = (
            when(count("*") >= FAMILY_SHARE * PACK_SETS, F.min("node"))
            .otherwise(REST)
            .alias("family")
        )
        node_families = with_group_totals(labelled, ["centre", "component"], family)
        families = stage(
            node_families.selectExpr("node", "doc_id", "component AS group", "family")
        )
    return Lookup.staged(families).join_even(members, ["node", "doc_id"])


def _find_candidate_families(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Pair each `node` with every `target` family that may contain a match, flagging negative slack as `is_loose`.

    A node's slack is its share of the allowed differences minus the number of its shingles absent from the target.
    Two nodes can match only if their slacks sum to at least 0, so two loose nodes never match.
    """

    @arrow_udf("array<bigint>")
    def hash_shingles(texts: pa.Array, centres: pa.Array) -> pa.Array:
        hashes = (
            rule.shingles(text.as_py()).view("int64") ^ centre.as_py()
            for text, centre in zip(texts, centres)
        )
        return pa.array(hashes, pa.list_(pa.int64()))

    node_cols = ["centre", "node", "family", "n_shingles"]
    family = col("family")
    target = col("target")
    node_shingles = members.select(
        *node_cols, explode(hash_shingles("text", "centre")).alias("shingle")
    )
    by_shingle = node_shingles.groupBy("shingle", "family").count().groupBy("shingle")
    is_shared_in_rest = bool_or((family == REST) & (col("count") > 1)).alias(
        "joins_rest"
    )
    shingle_families = by_shingle.agg(
        collect_list(family).alias("families"), is_shared_in_rest
    )
    shared_shingles = Lookup.of(
        shingle_families.where("size(families) > 1 OR joins_rest")
    )
    matches = shared_shingles.join_costly(node_shingles, ["shingle"]).withColumn(
        "target", explode("families")
    )
    overlaps = matches.where(
        (target != family) | ((target == REST) & col("joins_rest"))
    ).groupBy(*node_cols, target)
    size = col("n_shingles")
    slacks = materialize(
        overlaps.agg(rule.slack(size - count("*"), size).alias("slack"))
    )

    join_keys = ["centre", "family", "target"]
    reverse_slacks = Lookup.of(
        slacks.groupBy("centre", target, family)
        .agg(F.max("slack"))
        .toDF(*join_keys, "best_slack")
    )
    candidates = reverse_slacks.join(slacks, join_keys).where("slack + best_slack >= 0")
    return candidates.selectExpr("node", "target", "slack < 0 AS is_loose")


def _link_across_packs(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Compare nodes that share a key and are candidates for each other's family, unless both are loose."""
    family, target = col("family"), col("target")
    side_flag = (
        when(family < target, ON_ONE_SIDE)
        .when(family > target, ON_OTHER_SIDE)
        .otherwise(0)
    )
    routing_cols = {
        "marks": side_flag + col("is_loose").cast("int") * IS_LOOSE,
        "meeting": sort_array(array(family, target)),
    }
    candidates = (
        members.drop("packs")
        .join(_find_candidate_families(members, rule), "node")
        .withColumns(routing_cols)
    )
    sized = with_group_totals(
        candidates, ["centre", "meeting", "marks"], _required_pack_count()
    )
    packed = sized.withColumn(
        "pack", shiftleft(pmod(xxhash64("doc_id"), "packs"), MARK_BITS) + col("marks")
    )

    node_keys = packed.select("node", "meeting", "pack", explode("keys").alias("key"))
    packs_by_key = Lookup.of(
        node_keys.groupBy("meeting", "key").agg(collect_set("pack").alias("others"))
    )
    eligible_packs = F.filter(
        "others", lambda other: other.bitwiseAND(col("pack")) % (1 << MARK_BITS) == 0
    )
    target_packs = array_distinct(flatten(collect_list(eligible_packs))).alias("others")
    routes = (
        packs_by_key.join(node_keys, ["meeting", "key"])
        .groupBy("node", "meeting")
        .agg(target_packs)
    )
    routed = packed.join(routes, ["node", "meeting"]).withColumn(
        "other", explode("others")
    )
    return _compare(
        routed.withColumn(
            "tile", concat("meeting", sort_array(array("pack", "other")))
        ),
        rule,
    )


def _find_connected_components(
    sketches: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Label each linked `set_id` with the minimum ID in its connected component as `component_id`."""
    band_sketches = sketches.select("doc_id", "n_shingles", inline("bands"))
    members = _assign_clusters(
        _with_rarest_keys(_filter_by_shared_keys(band_sketches)), texts
    )
    linked = materialize(_link_within_packs(members.rows, rule))
    edges = _links(linked)
    if (members.metrics["most_packs"] or 0) > 1:
        multi_pack = _with_families(members.rows.where(col("packs") > 1), linked, rule)
        edges = edges.union(multi_pack.select("group", "doc_id")).union(
            _links(_link_across_packs(multi_pack, rule))
        )
    labelled = with_group_totals(
        connected_components(edges), ["component"], F.min("node").alias("component_id")
    )
    return labelled.select(col("node").alias("set_id"), "component_id")


def _deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by ID, keeping the row whose text sorts first. Only rows with duplicate IDs are shuffled."""
    ids = documents.select("doc_id").dropna()
    duplicate_ids = stage(
        ids.groupBy("doc_id").count().where(col("count") > 1).select("doc_id")
    )
    if not duplicate_ids.count:
        return documents
    unique, duplicates = (
        Lookup.staged(duplicate_ids).join(documents, ["doc_id"], how)
        for how in ("left_anti", "left_semi")
    )
    deduplicated = first_rows(
        duplicates.select(struct("*").alias("row")), ["row.doc_id"], ["row.text"]
    ).select("row.*")
    return unique.unionByName(deduplicated).select(*documents.columns)


def _materialize_groups(documents: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Materialize the groups, then free the sketches and shuffle files, which are about as large as the texts."""
    with shuffles_discarded(documents.sparkSession):
        return materialize_and_cleanup(
            documents.sparkSession, lambda: _label_documents(documents, rule)
        )


def _label_documents(documents: DataFrame, rule: SimilarityRule) -> DataFrame:
    texts = documents.select(
        col("doc_id").cast("bigint"), col("text").cast("binary")
    ).dropna(subset="doc_id")
    with small_batches(documents.sparkSession, TEXT_BATCH_SIZE):
        sketches = materialize(_build_sketches(texts, rule))
    by_digest = sketches.where(col("n_shingles") > 0).groupBy("set_digest")
    duplicates = by_digest.agg(
        F.min("doc_id").alias("set_id"), count("*").alias("copies")
    ).where(col("copies") > 1)
    set_id_lookup = Lookup.of(duplicates.drop("copies"))

    def with_set_id(rows: DataFrame) -> DataFrame:
        return set_id_lookup.join(rows, ["set_digest"], "left").withColumn(
            "set_id", coalesce("set_id", "doc_id")
        )

    distinct_sets = with_set_id(sketches).where(col("set_id") == col("doc_id"))
    components = Lookup.of(_find_connected_components(distinct_sets, texts, rule))
    labelled = components.join(with_set_id(sketches.drop("bands")), ["set_id"], "left")
    return labelled.select(
        "doc_id", "n_shingles", coalesce("component_id", "set_id").alias("component_id")
    )


def near_duplicate_groups(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return each `doc_id` with its distinct shingle count and `component_id`, the minimum ID in its component.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle size yields one
    shingle. Null and blank texts have no shingles and match nothing. The similarity threshold is inclusive, and texts
    are never truncated. Rows with a null ID are dropped, duplicate IDs keep the text that sorts first, and other
    columns are ignored. Empty input returns no rows.
    """
    return _materialize_groups(
        _deduplicate_by_id(documents.select("doc_id", "text")), rule
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep one row with the minimum ID from each of the `near_duplicate_groups`, preserving all columns.

    Rows with a null ID belong to no group and are retained.
    """
    unique_docs = _deduplicate_by_id(documents)
    drop_ids = (
        _materialize_groups(unique_docs, rule)
        .where(col("doc_id") != col("component_id"))
        .select("doc_id")
    )
    return (
        Lookup.of(drop_ids)
        .join_even(unique_docs, ["doc_id"], "left_anti")
        .select(*documents.columns)
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using an 85% Jaccard threshold on four-word shingles."""
    return near_duplicate_groups(
        read_table_parallel(spark, data_dir, "documents"), STRICT_SIMILARITY
    )


# Equivalent DuckDB query that compares all pairs sharing a shingle.
NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3])
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * shared >= 85 * (one.n_shingles + other.n_shingles - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""
