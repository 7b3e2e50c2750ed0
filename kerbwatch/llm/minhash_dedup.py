"""Cluster near-duplicate texts using an inverted index over their MinHash signatures.

1. Texts with identical shingle sets collapse into one node, so exact duplicates add no more work.
2. Each node is indexed under every (coordinate, value) of its signature. Two nodes that collide in
   ``t`` coordinates must share a posting list outside their ``t - 1`` longest, so prefix filtering
   keeps only the remaining short lists. This prunes most nodes and nearly all boilerplate.
3. Members of each posting list are compared in blocks. Pairs that are already connected are
   skipped. For the rest, collisions across all lists are counted from their sketches.
4. Candidate pairs above the match threshold are verified on their full shingle sets, and confirmed
   matches merge their connected components.

Steps 3 and 4 repeat. Initially each component emits only one candidate edge, which connects a large
cluster in linear time. Later, every cross-component pair is compared in the first posting list that
it shares. A pair is skipped only if its two texts are already known to be connected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.llm.arrays import (
    expand_runs,
    to_byte_buffer,
    find_run_offsets,
    slices_by_weight,
    align_batches_to_groups,
)
from kerbwatch.llm.components import merge_components, assign_component_ids
from kerbwatch.llm.frames import (
    broadcast_if_small,
    repartition_and_sort,
    apply_text_udf,
    sanitize_text,
    with_struct_fields,
)
from kerbwatch.llm.shingles import SUMMARY_SCHEMA, SimilarityConfig
from kerbwatch.scale.joins import join_null_safe
from kerbwatch.scale.scratch import stage
from kerbwatch.scale.sizes import get_group_limit

# Large blocks reduce replication across cells. Probe rounds need no replication, so they use small
# blocks to reduce comparisons.
_BLOCK, _SCOUTED_BLOCK = 4096, 512
_PAIRS_PER_BATCH = 20_000
# Similar texts share many posting lists, so probing one in this many is enough for initial edges.
_PROBED_LISTS = 3
_ROW_KEYS = ["doc_id", "text_key"]
_CELL_KEYS = ["list", "low_block", "high_block"]
_MEMBER_COLUMNS = ["block", "component", "node", "n_shingles"]
_CANDIDATE_SCHEMA = (
    "node long, other long, a long, b long, collisions long, has_more boolean"
)


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of ``docs`` to a near-duplicate group, returning one row per input row.

    Texts are split on ASCII whitespace and ASCII-lowercased. Texts that are null or have no words
    never match. Rows are compared by text even when they share an id. A null id is never chosen as
    a component id, and is kept only if its component has no other id.

    Returns:
        A DataFrame with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
        connected component) and ``kept`` (whether ``doc_id`` equals ``component_id``).
    """
    return _assign_duplicate_groups(docs, similarity).selectExpr(
        "doc_id",
        "n_shingles",
        "ifnull(component_id, doc_id) AS component_id",
        "doc_id <=> ifnull(component_id, doc_id) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicates` group, choosing the smallest id.

    Exact duplicate rows are deduplicated even if their text has no words. The schema is unchanged.
    """
    group_cols = ["component", "alone"]
    singleton_key = F.when(F.isnull("component"), F.struct(*_ROW_KEYS))
    assignments = _assign_duplicate_groups(docs, similarity).withColumn(
        "alone", singleton_key
    )
    row_counts = stage(assignments.groupBy(*group_cols, *_ROW_KEYS).count())
    representatives = row_counts.groupBy(*group_cols).agg(
        F.min(_by_id_nulls_last()).alias("winner")
    )
    duplicate_keys = stage(
        join_null_safe(row_counts, representatives, group_cols)
        .withColumn("wins", F.col("winner") == _by_id_nulls_last())
        .filter("NOT wins OR count > 1")
        .select(*_ROW_KEYS, "wins")
    )
    keyed = docs.select("doc_id", _text_key(), F.struct("*").alias("row"))
    flagged = join_null_safe(
        keyed, broadcast_if_small(duplicate_keys), _ROW_KEYS, "left"
    )
    deduplicated = flagged.filter("wins IS NULL")
    if not duplicate_keys.filter("wins").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter("wins").dropDuplicates(_ROW_KEYS)
        )
    return deduplicated.select("row.*")


def _text_key() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return F.xxhash64(sanitize_text()).alias("text_key")


def _by_id_nulls_last() -> Column:
    return F.struct(F.isnull("doc_id").alias("is_null"), *_ROW_KEYS)


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = docs.select("doc_id", _text_key(), sanitize_text().alias("text"))
    summary = apply_text_udf(similarity.summarise, SUMMARY_SCHEMA, F.col("text"))
    doc_summaries = stage(with_struct_fields(texts, summary).drop("text"))
    summary_aggs = (F.first(name).alias(name) for name in ("signature", "sketch"))
    nodes = stage(
        doc_summaries.filter("n_shingles > 0")
        .groupBy("set_key", "n_shingles")
        .agg(F.min(_by_id_nulls_last()).alias("first"), *summary_aggs)
        .select("*", "first.*", F.monotonically_increasing_id().alias("node"))
        .drop("first")
    )
    sketches = nodes.select("node", "n_shingles", "sketch", *_ROW_KEYS)
    candidates = stage(sketches.join(_prefix_filter(nodes, similarity), "node"))
    candidate_docs = join_null_safe(
        texts, broadcast_if_small(candidates.select("node", *_ROW_KEYS)), _ROW_KEYS
    )
    candidate_texts = stage(
        candidate_docs.select("node", "text").dropDuplicates(["node"])
    )
    members = _find_components(candidates.drop(*_ROW_KEYS), candidate_texts, similarity)
    labelled_nodes = assign_component_ids(
        nodes.selectExpr("node", "set_key", "doc_id AS first_id"), members
    )
    groups = labelled_nodes.select("set_key", "component", "component_id")
    return join_null_safe(
        doc_summaries.select(*_ROW_KEYS, "n_shingles", "set_key"),
        groups,
        ["set_key"],
        "left",
    )


def _prefix_filter(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the shortest posting ``lists`` of each node that shares enough lists to match."""
    postings = nodes.select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = postings.select("node", F.xxhash64("coordinate", "value").alias("list"))
    shared_lists = postings.groupBy("list").count().filter("count > 1")
    suffix_len = similarity.min_collisions - 1
    return (
        join_null_safe(postings, shared_lists, ["list"])
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "list")))["list"].alias(
                "lists"
            )
        )
        .filter(F.size("lists") > suffix_len)
        .withColumn("lists", F.slice("lists", 1, F.size("lists") - suffix_len))
    )


def _find_components(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the connected ``component`` of each candidate ``node``."""
    block_size = min(_BLOCK, get_group_limit(candidates.sparkSession))
    members = candidates.selectExpr("node", "node AS component", "lists")
    pair_limit = 0
    is_first_round = True
    has_new_edges = True
    while True:
        postings = members.select("node", "component", F.explode("lists").alias("list"))
        lists = stage(_multi_component_lists(postings))
        max_others = lists.agg(F.max("n_others")).first()[0]
        if max_others is None:
            return members
        if (
            is_first_round
            or not pair_limit
            and has_new_edges
            and max_others > block_size
        ):
            sampled_postings = postings.join(
                lists.filter(F.col("list") % _PROBED_LISTS == 0), "list"
            )
            cells = _build_cells(
                _diagonal_blocks(sampled_postings, min(block_size, _SCOUTED_BLOCK)),
                candidates,
            )
        else:
            pair_limit = 16 * pair_limit or 8
            cells = _build_cells(
                _block_pairs(postings.join(lists, "list"), block_size), candidates
            )
        checked_pairs = stage(
            _verify_candidate_pairs(
                _generate_candidate_pairs(cells, similarity, pair_limit),
                texts,
                similarity,
            )
        )
        edges = checked_pairs.filter("is_link")
        unresolved = _unresolved_component_pairs(checked_pairs)
        is_first_round = False
        has_new_edges = not edges.isEmpty()
        is_last_round = pair_limit and unresolved.isEmpty()
        if pair_limit and not is_last_round:
            flagged = join_null_safe(members, unresolved, ["component"], "left")
            members = flagged.selectExpr(
                "node", "component", "if(in_doubt, lists, NULL) AS lists"
            )
        if has_new_edges:
            members = stage(merge_components(members, edges))
        if is_last_round:
            return members


def _unresolved_component_pairs(checked_pairs: DataFrame) -> DataFrame:
    """Return the components in pairs that have no confirmed edge but still have unchecked candidates."""
    return (
        checked_pairs.groupBy("a", "b")
        .agg(F.expr("any(has_more) AND NOT any(is_link) AS in_doubt"))
        .filter("in_doubt")
        .select(F.explode(F.array("a", "b")).alias("component"), "in_doubt")
        .distinct()
    )


def _multi_component_lists(postings: DataFrame) -> DataFrame:
    """Return the posting lists that span multiple components.

    Each row has the list's largest component (``major``) and the member counts in and outside it.
    """
    return (
        postings.groupBy("list", "component")
        .count()
        .groupBy("list")
        .agg(
            F.sum("count").alias("total"),
            F.max(F.struct("count", "component")).alias("largest"),
        )
        .selectExpr(
            "list", "largest.component AS major", "largest.count AS n_major", "total"
        )
        .withColumn("n_others", F.expr("total - n_major"))
        .filter("n_others > 0")
    )


def _assign_block(n_members: Column, block_size: int) -> Column:
    return F.pmod(F.xxhash64("node", "list"), F.ceil(n_members / block_size))


def _diagonal_blocks(postings: DataFrame, block_size: int) -> DataFrame:
    """Assign each posting a ``block`` within its list, paired only with itself (``met``)."""
    block_id = _assign_block(F.col("total"), block_size)
    return postings.withColumns({"block": block_id, "met": block_id})


def _block_pairs(postings: DataFrame, block_size: int) -> DataFrame:
    """Assign each posting a ``block`` and replicate it for each block to compare against (``met``).

    Blocks of the largest component do not need to be compared with each other.
    """
    is_major = F.expr("component = major")
    n_major = F.col("n_major")
    n_others = F.col("n_others")
    first_major_block = F.ceil(n_others / block_size)
    block_id = F.when(is_major, first_major_block + _assign_block(n_major, block_size))
    n_paired_blocks = first_major_block + F.when(is_major, 0).otherwise(
        F.ceil(n_major / block_size)
    )
    with_blocks = postings.withColumn(
        "block", block_id.otherwise(_assign_block(n_others, block_size))
    )
    return with_blocks.withColumn(
        "met", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    )


def _build_cells(block_pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the members of each cell (block pair), joining sketches last to shuffle them once."""
    return block_pairs.join(candidates, "node").selectExpr(
        "list",
        "least(block, met) AS low_block",
        "greatest(block, met) AS high_block",
        *_MEMBER_COLUMNS,
        "sketch",
        "filter(lists, other -> other < list) AS earlier",
    )


def _generate_candidate_pairs(
    cells: DataFrame, similarity: SimilarityConfig, pair_limit: int
) -> DataFrame:
    """Return (``node``, ``other``) pairs above the match threshold, with components ``a`` and ``b``.

    Each cell emits its top ``pair_limit`` pairs per component pair and sets ``has_more`` if others
    remain. With a limit of 0, each component emits one pair, with the lowest matching component id.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, *_CELL_KEYS):
            yield from _compare_cell_members(batch, similarity, pair_limit)

    cells = cells if pair_limit else cells.drop("earlier")
    pairs = repartition_and_sort(cells, _CELL_KEYS, *_MEMBER_COLUMNS).mapInArrow(
        compare_batches, _CANDIDATE_SCHEMA
    )
    if pair_limit:
        return pairs
    best_pair = F.min(F.struct("b", -F.col("collisions"), "node", "other", "has_more"))
    return pairs.groupBy("a").agg(best_pair.alias("best")).select("a", "best.*")


def _compare_cell_members(
    cells: pa.RecordBatch, similarity: SimilarityConfig, pair_limit: int
) -> Iterator[pa.RecordBatch]:
    """Compare each member with preceding ones in its cell, skipping its own component or block."""
    cell_keys = [cells[key].to_numpy() for key in _CELL_KEYS]
    block, component, node, n_shingles = (
        cells[name].to_numpy() for name in _MEMBER_COLUMNS
    )
    sketches = to_byte_buffer(cells["sketch"])[0].reshape(len(node), -1)

    def get_run_starts(*keys: np.ndarray) -> np.ndarray:
        offsets = find_run_offsets(*keys)
        return np.repeat(offsets[:-1], np.diff(offsets))

    cell_starts = get_run_starts(*cell_keys)
    n_comparisons = (
        get_run_starts(
            *cell_keys, np.where(cell_keys[1] == cell_keys[2], component, block)
        )
        - cell_starts
    )
    for row_slice in slices_by_weight(n_comparisons, _PAIRS_PER_BATCH):
        left, positions = expand_runs(n_comparisons[row_slice])
        left += row_slice.start
        right = cell_starts[left] + positions
        collisions = similarity.screen(
            sketches[left] ^ sketches[right], n_shingles[left], n_shingles[right]
        )
        a, b = component[left], component[right]
        matches = np.flatnonzero((collisions > 0) & (a != b))
        if pair_limit:
            matches = np.delete(
                matches,
                _find_already_compared(cells["earlier"], left[matches], right[matches]),
            )
        matches = matches[np.lexsort([-collisions[matches], b[matches], a[matches]])]
        group_sizes = np.diff(
            find_run_offsets(a[matches], b[matches])
            if pair_limit
            else find_run_offsets(a[matches])
        )
        group, rank = expand_runs(group_sizes)
        is_top = rank < max(pair_limit, 1)
        pair_columns = {
            "node": node[left],
            "other": node[right],
            "a": a,
            "b": b,
            "collisions": collisions,
        }
        top_pairs = {
            name: values[matches[is_top]] for name, values in pair_columns.items()
        }
        yield pa.record_batch(
            {**top_pairs, "has_more": group_sizes[group[is_top]] > pair_limit}
        )


def _find_already_compared(
    earlier_lists: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the indices of pairs whose members share an earlier posting list."""
    pair_lists = earlier_lists.take(np.column_stack([left, right]).ravel())
    pair_indices = expand_runs(pair_lists.value_lengths().to_numpy())[0] // 2
    list_ids = pair_lists.flatten().to_numpy()
    list_ids = list_ids[np.lexsort([list_ids, pair_indices])]
    return pair_indices[1:][
        (pair_indices[1:] == pair_indices[:-1]) & (list_ids[1:] == list_ids[:-1])
    ]


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    # The shuffle also keeps candidate generation and verification in separate tasks, so each task
    # needs only one Python worker.
    pair_texts = join_null_safe(pairs, texts.hint("merge"), ["node"])
    pair_texts = join_null_safe(
        pair_texts, texts.toDF("other", "other_text"), ["other"]
    )
    is_link = apply_text_udf(
        similarity.confirm, "boolean", F.col("text"), F.col("other_text")
    )
    return pair_texts.select("a", "b", "has_more", is_link.alias("is_link"))
