"""Group documents by an exact similarity join on SpotSigs, using only DataFrame operations.

Signature sets are partitioned by length and indexed by their rarest signatures (prefix filtering).
Two sets can match only if they are in the same or adjacent partitions and share a posting list,
with enough signatures remaining in both to reach the required overlap (positional filtering). Only
these candidate pairs are intersected.

Large clusters of near-duplicates or templated pages would collide in every posting list. To limit
this, each list uses its easiest-to-match set as its head and prunes sets that could not match even
the head. The rest are compared with the head first, and then only with sets outside their group.
Those comparisons run in rounds of increasing size, so later rounds skip pairs already grouped.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    sort_array,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.spot_signatures import (
    MIN_SIMILARITY,
    SpotSignatureConfig,
    is_match,
    length_partition,
    min_overlap,
)
from tallyhouse.llm.steps import checkpoint_step
from tallyhouse.runtime.tuning import repartition_if_small, with_column_evaluated_once

_LIST = ["signature", "partition"]
# Each round samples 1 in N sets to compare against. The last uses all sets, so no link is missed.
_WAVES = (64, 8, 1)


def spot_signature_groups(
    documents: DataFrame,
    config: SpotSignatureConfig = SpotSignatureConfig(),
    *,
    threshold: float = MIN_SIMILARITY,
    text: str = "text",
    identifier: str = "doc_id",
) -> DataFrame:
    """Return the id, `n_signatures`, `component_id` and `component_size` of every row.

    Rows whose signatures have a Jaccard similarity of at least `threshold` are linked into
    connected components. `component_id` is the component's smallest id, and is null only if all its
    ids are. Texts with no words form one component, and duplicate rows are preserved.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = documents.select(
        col(identifier).alias("id"), text_or_empty(text).alias("text")
    )
    doc_signatures = with_column_evaluated_once(
        repartition_if_small(texts), "signatures", config.signatures(col("text"))
    )
    node = unhex(md5(to_json("signatures")))
    doc_signatures = checkpoint_step(
        doc_signatures.select("id", node.alias("node"), "signatures"), "signatures"
    )
    sets = checkpoint_step(doc_signatures.drop("id").dropDuplicates(["node"]), "sets")

    entries = _filter_candidate_entries(
        checkpoint_step(_build_inverted_index(sets, threshold), "entries"), threshold
    )
    head_pairs = entries.where("head != node").selectExpr("head as a", "node as b")
    groups = _find_connected_components(_verified(head_pairs, sets, threshold))
    for sample_modulus in _WAVES:
        grouped = checkpoint_step(_with_group(entries, groups), "entries")
        links = _verified(
            _find_cross_group_candidates(grouped, threshold, sample_modulus),
            sets,
            threshold,
        )
        if not links.isEmpty():
            groups = _find_connected_components(groups.toDF("a", "b").union(links))

    members = doc_signatures.select(
        "id", "node", F.size("signatures").alias("n_signatures")
    )
    members = checkpoint_step(_with_group(members, groups), "members")
    components = members.groupBy("group").agg(
        F.min("id").alias("component_id"), F.count("*").alias("component_size")
    )
    return members.join(checkpoint_step(components, "components"), "group").select(
        col("id").alias(identifier), "n_signatures", "component_id", "component_size"
    )


def _build_inverted_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Build (signature, partition, node, size, rest) entries for each set's rarest signatures.

    `rest` is the number of signatures remaining in the set, including the current one. Each set is
    indexed in its own length partition and the next. Signatures unique to one set sort first and
    are omitted.
    """
    postings = sets.select(
        "node",
        F.size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    frequencies = checkpoint_step(
        postings.groupBy("signature").count().where("count > 1"), "frequencies"
    )
    sorted_signatures = (
        postings.join(frequencies, "signature")
        .groupBy("node", "size")
        .agg(sort_array(collect_list(struct("count", "signature"))).alias("shared"))
    )
    size = col("size")
    base_partition = length_partition(size, threshold)
    return (
        sorted_signatures.select(
            "*", posexplode("shared.signature").alias("place", "signature")
        )
        .withColumn("rest", F.size("shared") - col("place"))
        .where(col("rest") >= min_overlap(size, size * threshold, threshold))
        .withColumn("partition", explode(array(base_partition, base_partition + 1)))
        .select(*_LIST, "node", "size", "rest")
    )


def _filter_candidate_entries(entries: DataFrame, threshold: float) -> DataFrame:
    """Keep the entries that could match within their posting list, and add the list's `head`.

    The smaller set in a match has enough remaining signatures to match a set of its own size. The
    head is the smallest such set in the list, so its required overlap is a lower bound for the list.
    """
    size = col("size")
    remaining = col("rest")
    head_size = col("head.size")
    heads = (
        entries.where(remaining >= min_overlap(size, size, threshold))
        .groupBy(*_LIST)
        .agg(F.min(struct("size", "node")).alias("head"))
    )
    candidates = entries.join(checkpoint_step(heads, "heads"), _LIST).where(
        (size >= head_size) & (remaining >= min_overlap(size, head_size, threshold))
    )
    return checkpoint_step(candidates.withColumn("head", col("head.node")), "hopeful")


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return rows.join(groups, "node", "left").withColumn(
        "group", coalesce("group", "node")
    )


def _find_cross_group_candidates(
    entries: DataFrame, threshold: float, sample_modulus: int
) -> DataFrame:
    """Find pairs from different groups that share a posting list and pass the overlap filter.

    One side of the join excludes the list's largest group, so that group is never self-joined.
    The other side is a hash-based sample of 1 in `sample_modulus` sets.
    """
    group_sizes = entries.groupBy(*_LIST, "group").count()
    largest_groups = group_sizes.groupBy(*_LIST).agg(
        F.max(struct("count", "group"))["group"].alias("main")
    )
    minority_entries = entries.join(
        checkpoint_step(largest_groups, "main-groups"), _LIST
    ).where("group != main")
    sampled_entries = entries.where(pmod(xxhash64("node"), sample_modulus) == 0)
    required_overlap = min_overlap(col("x.size"), col("y.size"), threshold)
    return (
        checkpoint_step(minority_entries, "outsiders")
        .alias("x")
        .join(sampled_entries.alias("y"), _LIST)
        .where("x.group < y.group or y.group = main")
        .where(least("x.rest", "y.rest") >= required_overlap)
        .selectExpr("least(x.node, y.node) as a", "greatest(x.node, y.node) as b")
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    pair_signatures = (
        checkpoint_step(pairs.distinct(), "candidates")
        .join(sets.toDF("a", "left"), "a")
        .join(sets.toDF("b", "right"), "b")
    )
    matches = pair_signatures.where(is_match(col("left"), col("right"), threshold))
    return checkpoint_step(matches.select("a", "b"), "links")


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Return (node, group), mapping each endpoint of links (a, b) to its component's representative.

    Contracts the graph until no links remain, then propagates labels back through the merges.
    """
    merges = []
    for seed in count():
        merges.append(checkpoint_step(_merges(links, seed), "merges"))
        relabelled = links.join(merges[-1].toDF("a", "x"), "a").join(
            merges[-1].toDF("b", "y"), "b"
        )
        cross_group_links = relabelled.where("x != y").selectExpr(
            "least(x, y) as a", "greatest(x, y) as b"
        )
        links = checkpoint_step(cross_group_links.distinct(), "links")
        if links.isEmpty():
            break
    groups = merges.pop()
    for merge in reversed(merges):
        resolved = merge.join(groups.toDF("group", "final"), "group", "left")
        groups = checkpoint_step(
            resolved.selectExpr("node", "coalesce(final, group) as group"), "groups"
        )
    return groups


def _merges(links: DataFrame, seed: int) -> DataFrame:
    """Return (node, group), mapping each node to its neighbour with the lowest hash.

    With an odd seed a node counts as its own neighbour, which shrinks any graph by a constant
    factor. With an even seed it does not, so all near-duplicates of one head merge in one round.
    """
    symmetric_links = links.union(links.select("b", "a")).toDF("node", "other")
    candidates = [
        struct(xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("end"))
        for endpoint in (("other", "node") if seed % 2 else ("other",))
    ]
    return symmetric_links.groupBy("node").agg(
        F.min(array_min(array(*candidates)))["end"].alias("group")
    )
