"""Group near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Link documents with identical shingle sets, and pass only one representative to the later steps.
2. Index each document by its tokens, which are (coordinate, value) pairs. A document with fewer shared
   tokens than the match threshold cannot match any other, which eliminates most of a corpus.
3. Sort each candidate's shared tokens by posting list length. Any pair that meets the threshold must
   share one of its rarest tokens, the *prefix*, so the long posting lists are never scanned.
4. Compare each candidate with the *hubs*, the most representative documents in its prefix posting lists.
   This connects a group of close duplicates of any size with a few comparisons per document.
5. Split the posting lists that still contain unconnected documents into tiles. Count collisions for the
   unconnected pairs only, and verify those that meet the threshold against their full shingle sets.

Each row is a graph *node* identified by a surrogate key, since document ids may be null or duplicated.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    log,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    semi_join_documents,
    document_join_condition,
    anti_join_documents,
)
from tillhouse.llm.near_duplicates.links import link_to_hubs, find_remaining_links
from tillhouse.llm.near_duplicates.sketches import (
    SKETCH_COLUMNS,
    Similarity,
    compute_shingle_sets,
    sketch,
)
from tillhouse.llm.tasks import map_column
from tillhouse.operators.balance import broadcast_if_small, skew_safe_join
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.dedupe import get_earliest_per_key
from tillhouse.sources.scratch import ScratchFolder, materialize


def duplicate_groups(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``DOCUMENT_KEY``, ``n_shingles``, ``component_id`` and ``kept`` (its group's survivor) flag.

    A group is a connected component of the similarity graph, identified by its smallest ``doc_id``. The
    full text is split into words on ASCII whitespace, and only A-Z are lowercased. A text shorter than
    the shingle size produces a single shingle.

    Null, empty and blank texts have no shingles and are never linked. Null ids sort last. Rows with the
    same id are treated as separate documents; if their text is also the same, they get the same
    result. Empty input produces empty output.
    """
    sketches = map_column(
        select_keyed_texts(documents),
        "text",
        partial(sketch, similarity),
        SKETCH_COLUMNS,
    )
    with ScratchFolder(documents.sparkSession) as scratch:
        sketches = scratch.keep(
            sketches.withColumn("node", monotonically_increasing_id())
        )
        exact_links = scratch.keep(_link_identical_sets(sketches))
        distinct_sketches = sketches.join(
            broadcast_if_small(exact_links.select("node")), "node", "left_anti"
        )
        candidates = scratch.keep(
            _find_candidates(distinct_sketches, similarity, scratch)
        )
        candidates = scratch.keep(_with_shingles(candidates, documents, similarity))
        hub_links = scratch.keep(link_to_hubs(candidates, similarity, scratch))
        links = exact_links.union(hub_links.drop("hub")).union(
            find_remaining_links(candidates, hub_links, similarity, scratch)
        )
        return materialize(
            _build_dedup_results(sketches, find_connected_components(links))
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns, even if that row is itself duplicated."""
    decisions = (
        duplicate_groups(documents, similarity).groupBy(*DOCUMENT_KEY, "kept").count()
    )
    decisions = materialize(decisions.filter(~col("kept") | (col("count") > 1)))
    unique_docs = anti_join_documents(documents, decisions)
    duplicated_keys = decisions.filter("kept")
    if duplicated_keys.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        semi_join_documents(documents, duplicated_keys).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _link_identical_sets(sketches: DataFrame) -> DataFrame:
    nodes = sketches.filter(col("n_shingles") > 0).select("set_digest", "node")
    representatives = nodes.groupBy("set_digest").agg(
        F.min("node").alias("other"), count("*").alias("copies")
    )
    links = skew_safe_join(
        nodes, representatives.filter(col("copies") > 1), "set_digest"
    )
    return links.filter(col("node") != col("other")).select("node", "other")


def _find_candidates(
    sketches: DataFrame, similarity: Similarity, scratch: ScratchFolder
) -> DataFrame:
    """Return nodes with enough shared ``tokens`` (sorted rarest first), and their total log frequency, ``typical``."""
    postings = sketches.select("node", explode("tokens").alias("token"))
    shared_tokens = scratch.keep(
        postings.groupBy("token").count().filter(col("count") > 1)
    )
    return (
        postings.join(shared_tokens, "token")
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("count", "token")))["token"].alias("tokens"),
            F.sum(log("count")).alias("typical"),
        )
        .filter(size("tokens") >= similarity.min_matches)
        .join(sketches.select("node", *DOCUMENT_KEY, "n_shingles"), "node")
    )


def _with_shingles(
    candidates: DataFrame, documents: DataFrame, similarity: Similarity
) -> DataFrame:
    """Recompute the candidates' shingle sets. Storing them for all documents would take more space than the corpus."""
    texts, candidate_keys = select_keyed_texts(documents), broadcast_if_small(
        candidates.select("node", *DOCUMENT_KEY)
    )
    texts = texts.join(
        candidate_keys, document_join_condition(texts, candidate_keys)
    ).select("node", "text")
    return map_column(
        candidates.drop(*DOCUMENT_KEY).join(
            get_earliest_per_key(texts, ["node"], ["node"]), "node"
        ),
        "text",
        lambda texts: [
            compute_shingle_sets(texts, similarity.shingle_words).to_arrow()
        ],
        "shingles array<long>",
    )


def _build_dedup_results(sketches: DataFrame, components: DataFrame) -> DataFrame:
    nodes = sketches.join(components, "node", "left").select(
        *DOCUMENT_KEY,
        "n_shingles",
        coalesce("root", "node").alias("root"),
        struct(isnull("doc_id").alias("has_no_id"), *DOCUMENT_KEY).alias("seniority"),
    )
    survivors = nodes.groupBy("root").agg(F.min("seniority").alias("keeper"))
    return skew_safe_join(nodes, survivors, "root").select(
        *DOCUMENT_KEY,
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        (col("seniority") == col("keeper")).alias("kept"),
    )
