"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global ordering of shingles, two sufficiently similar sets must share a shingle in their
*prefixes* (the first few shingles of each). Since this holds for every ordering, a pair is verified
only if its prefixes overlap under all of them. Every ordering starts with the shingles unique to
one set, which prunes most documents immediately. The first ordering continues from rare to common
shingles and generates the candidate pairs. The others give progressively less weight to frequency
and break ties with independent hashes.

Shingles are compared by 64-bit hash. Identical sets are deduplicated before the join.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from matchframe.llm import shingles
from matchframe.llm.components import connected_components
from matchframe.llm.frames import (
    broadcast_if_small,
    document_key,
    stored,
    text_or_empty,
    with_group_totals,
    exclude_documents,
)
from matchframe.operators.keyed import first_per_key, lookup
from matchframe.sources.tables import small_table
from matchframe.sources.workspace import keeps_only_result

# A pivot pass costs about COMPARISONS_PER_PASS comparisons per prefix entry. Passes stop once they
# have cost as much as comparing all remaining pairs, or at most STALLED_SHARE of their pairs match.
COMPARISONS_PER_PASS = 2
STALLED_SHARE = 0.05


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the Jaccard similarity join.

    Documents match when their shingle sets have a Jaccard similarity of at least ``min_percent``.
    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and null or wordless text matches nothing.
    ``orders`` and ``tile_sets`` (how many sets of a large bucket one task compares) only affect
    performance.
    """

    shingle_words: int = 5
    min_percent: int = 75
    orders: int = 3
    tile_sets: int = 256

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.orders, self.tile_sets) < 1:
            raise ValueError("shingle_words, orders and tile_sets must be at least 1")
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets sharing ``overlap`` shingles meet the similarity threshold."""
        scaled_overlap = (100 + self.min_percent) * overlap.cast("long")
        return scaled_overlap >= self.min_percent * (size + other_size)

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size must share with any match."""
        return call_function("div", size * self.min_percent + 99, lit(100))


@keeps_only_result
def near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster (integer ``doc_id``, ``text``) rows into connected components of near duplicates.

    For each row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id,
    null only if all ids are), the join key ``document`` and a ``representative`` flag. Identical
    rows match each other like any other duplicates.

    A pair is verified only if its sets are not already known to be connected, so a cluster of
    thousands of near duplicates costs only a few comparisons per document.
    """
    sizes, members, sets = _build_distinct_sets(docs, settings)
    roots = _cluster_sets(sets, settings).toDF("set_id", "root")
    doc_roots = lookup(members, roots, ["set_id"]).select(
        "document", coalesce("root", "set_id").alias("root")
    )
    aggregations = {"first": (F.min, struct(isnull("document.doc_id"), "document"))}
    grouped = with_group_totals(
        stored(doc_roots, "rooted"), "root", "document", aggregations
    )
    representative = coalesce("first.document", "document")
    return sizes.join(grouped, "document", "left").select(
        "document.doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        "document",
        (representative == col("document")).alias("representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the full row with the smallest id from each :func:`near_duplicates` cluster."""
    clustered = near_duplicates(docs, settings).filter(col("n_shingles") > 0)
    counts = clustered.groupBy("document", "representative").count()
    duplicates = stored(
        counts.filter(~col("representative") | (col("count") > 1)), "surplus"
    )
    unique_docs = exclude_documents(docs, duplicates)
    tied_keys = duplicates.filter("representative")
    if tied_keys.isEmpty():
        return unique_docs
    tied_rows = docs.select(document_key(), struct("*").alias("row")).join(
        tied_keys, "document"
    )
    sortable = tied_rows.withColumn("spelling", col("row").cast("string"))
    return unique_docs.union(
        first_per_key(sortable, ["document"], ["spelling"]).select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Find all matching pairs of distinct shingle sets, and map documents to their sets.

    Returns (``a``, ``b``, ``jaccard``) edges between set ids, and a (``doc_id``, ``set_id``) mapping
    that covers at least every document with a match or duplicate. The number of edges is quadratic
    in cluster size, so use :func:`near_duplicates` if only the clusters are needed.
    """
    _, members, sets = _build_distinct_sets(docs, settings)
    entries = stored(
        _find_unresolved_entries(_build_prefix_index(sets), 0, settings),
        "prefix-entries",
    )
    edges = _verified(
        stored(_generate_remaining_pairs(entries, settings), "candidates"),
        sets,
        settings,
    )
    return edges, members.select("document.doc_id", "set_id")


def _build_distinct_sets(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, ...]:
    """Return all rows' set sizes, each candidate document's ``set_id``, and the sets with prefixes."""
    width = settings.shingle_words
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    sizes = stored(shingles.with_shingle_counts(texts, width), "set-sizes")
    owner_id = coalesce(col("document.doc_id").cast("long"), lit(0)).alias("holder")
    n_shingles = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    unshared = shingles.count_unshared_shingles(
        texts.select(owner_id, "text"), width, n_shingles
    )

    size = F.max("n_shingles")
    n_shared = F.max("n_shingles") - coalesce(F.sum("private"), lit(0))
    # Unshared shingles are counted per id, so rows that share an id cannot be pruned here.
    is_candidate = (100 * n_shared >= settings.min_percent * size) | (
        F.count("n_shingles") > 1
    )
    candidate_ids = (
        sizes.select(owner_id, "n_shingles")
        .unionByName(unshared, allowMissingColumns=True)
        .groupBy("holder")
        .agg(is_candidate.alias("may_link"))
        .filter("may_link")
    )
    candidate_ids = broadcast_if_small(
        stored(candidate_ids.select("holder"), "linkable")
    )
    candidates = (
        texts.select("*", owner_id)
        .join(candidate_ids, "holder", "left_semi")
        .drop("holder")
    )
    shingled = shingles.with_shingle_sets(candidates, width).filter(
        F.size("shingles") > 0
    )
    digest = unhex(sha2("packed", 256)).alias("digest")
    shingled = stored(shingled.select("document", "shingles", digest), "shingled")

    distinct_sets = shingled.drop("document").dropDuplicates(["digest"])
    sets = stored(
        distinct_sets.withColumn("set_id", monotonically_increasing_id()), "sets"
    )
    members = shingled.select("document", "digest").distinct()
    members = lookup(members, sets.select("digest", "set_id"), ["digest"]).drop(
        "digest"
    )
    return sizes, members, stored(_with_prefixes(sets, settings), "ordered-sets")


def _with_prefixes(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``set_id``, ``size``, the ``shared`` shingles and the shared part of each prefix."""
    size = F.size("shingles").cast("long").alias("size")
    entries = sets.select("set_id", size, "shingles").select(
        "set_id", "size", explode("shingles").alias("shingle")
    )
    frequencies = entries.groupBy("shingle").count().filter(col("count") > 1)
    prefix_len = F.size("found") - settings.least_overlap(col("size")) + 1

    def build_prefix(order: int) -> Column:
        def sort_key(entry: Column) -> Column:
            frequency_bin = floor(3 * log2(entry["count"]) / 6**order)
            tie_breaker = shiftrightunsigned(xxhash64(entry["shingle"], lit(order)), 8)
            return shiftleft(frequency_bin, 56) + tie_breaker

        return F.slice(
            sort_array(transform("found", sort_key)), 1, prefix_len.cast("int")
        )

    return (
        lookup(entries, frequencies, ["shingle"], "inner")
        .groupBy("set_id", "size")
        .agg(collect_list(struct("shingle", "count")).alias("found"))
        .filter(prefix_len > 0)
        .select(
            "set_id",
            "size",
            col("found.shingle").alias("shared"),
            F.size("found").alias("n_shared"),
            *[
                build_prefix(order).alias(f"prefix_{order}")
                for order in range(settings.orders)
            ],
        )
    )


def _build_prefix_index(sets: DataFrame) -> DataFrame:
    """Build an inverted index with one row per set and ``token`` of its first prefix.

    ``remaining`` is the number of shingles in the set from that token onward.
    """
    tokens = sets.select("*", posexplode("prefix_0").alias("at", "token"))
    remaining = (col("n_shared") - col("at")).alias("remaining")
    return tokens.select(
        "token", "set_id", "size", remaining, col("set_id").alias("component")
    )


def _cluster_sets(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the connected components of matching sets as (``node``, ``root``) rows.

    Each pass compares every set with one pivot. Candidates that are still unconnected are then
    compared exhaustively, so no edge that would merge two components is missed.
    """
    entries = _build_prefix_index(sets)
    has_stalled = False
    edges = small_table(sets.sparkSession, "a long, b long")
    roots = small_table(sets.sparkSession, "node long, root long")
    for iteration in count():
        entries = stored(
            _find_unresolved_entries(entries, iteration, settings), "prefix-entries"
        )
        n_entries, n_pending = entries.agg(
            F.count("*"), F.sum(when(col("outsider"), col("bucket_size")))
        ).first()
        if not n_pending:
            break
        is_final_pass = (
            has_stalled or n_pending <= iteration * COMPARISONS_PER_PASS * n_entries
        )
        if is_final_pass:
            pairs = stored(_generate_remaining_pairs(entries, settings), "candidates")
        else:
            pairs = stored(
                _generate_pivot_pairs(entries, iteration, settings), "candidates"
            )
        new_edges = stored(_verified(pairs, sets, settings).select("a", "b"), "links")
        has_stalled = (
            iteration > 0 and new_edges.count() <= STALLED_SHARE * pairs.count()
        )
        edges = edges.union(new_edges)
        roots = connected_components(edges)
        if is_final_pass:
            break
        entries = lookup(entries, roots.toDF("set_id", "root"), ["set_id"]).select(
            "token",
            "set_id",
            "size",
            "remaining",
            coalesce("root", "set_id").alias("component"),
        )
    return roots


def _find_unresolved_entries(
    entries: DataFrame, iteration: int, settings: JoinSettings
) -> DataFrame:
    """Return the index entries that can still yield a new edge, with their token's bucket stats.

    A bucket's first pivot is the set with the fewest rarer shingles, as it is the most similar to
    the others. Later pivots are chosen by hash. ``outsider`` flags entries outside the bucket's
    largest component. A positional filter drops entries with too few remaining shingles to match
    even the bucket's smallest set.
    """
    member_cols = ["set_id", "size", "remaining", "component"]
    centrality = col("remaining") / col("size")
    pivot_score = (
        xxhash64("set_id", "token", lit(iteration)) if iteration else centrality
    )
    component_stats = entries.groupBy("token", "component").agg(
        F.count("*").alias("sets"),
        F.min("size").alias("size"),
        F.max(struct(pivot_score.alias("merit"), *member_cols)).alias("best"),
    )
    bucket_stats = component_stats.groupBy("token").agg(
        F.sum("sets").alias("bucket_size"),
        F.min("size").alias("smallest"),
        (F.count("*") > 1).alias("is_divided"),
        F.max(struct("sets", "component"))["component"].alias("largest"),
        F.max("best").alias("pivot"),
    )
    return (
        lookup(entries, bucket_stats.filter("is_divided"), ["token"], "inner")
        .filter(settings.suffices(col("remaining"), col("size"), col("smallest")))
        .withColumn("outsider", col("component") != col("largest"))
        .select("token", *member_cols, "bucket_size", "pivot", "outsider")
    )


def _generate_pivot_pairs(
    entries: DataFrame, iteration: int, settings: JoinSettings
) -> DataFrame:
    """Pair each set with one pivot: its largest bucket's on the first pass, then chosen by hash."""
    priority = xxhash64("token", lit(iteration)) if iteration else col("bucket_size")
    return (
        entries.filter(_is_candidate_pair(col("pivot"), settings))
        .groupBy(col("set_id").alias("a"))
        .agg(max_by("pivot.set_id", priority).alias("b"))
    )


def _generate_remaining_pairs(entries: DataFrame, settings: JoinSettings) -> DataFrame:
    """Pair each ``outsider`` with its bucket's sets from other components, salting large buckets."""
    n_tiles = ceil(col("bucket_size") / settings.tile_sets)
    replicated = entries.filter("outsider").select(
        "token",
        explode(sequence(lit(0), n_tiles - 1)).alias("tile"),
        struct("set_id", "size", "remaining", "component").alias("other"),
    )
    id_cols = ["set_id", "other.set_id"]
    return (
        entries.withColumn("tile", pmod(xxhash64("set_id"), n_tiles))
        .join(replicated, ["token", "tile"])
        .filter(_is_candidate_pair(col("other"), settings))
        .select(least(*id_cols).alias("a"), greatest(*id_cols).alias("b"))
        .distinct()
    )


def _is_candidate_pair(other: Column, settings: JoinSettings) -> Column:
    """Check that ``other`` is in another component and can match if this is the first shared token."""
    max_overlap = least("remaining", other["remaining"])
    is_cross_component = col("component") != other["component"]
    return is_cross_component & settings.suffices(
        max_overlap, col("size"), other["size"]
    )


def _verified(pairs: DataFrame, sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Filter materialized pairs by the other orderings' prefixes, then by exact Jaccard similarity."""
    set_ids = stored(
        pairs.select(explode(array("a", "b")).alias("set_id")).distinct(), "named"
    )
    sets = sets.join(broadcast_if_small(set_ids), "set_id", "left_semi")

    def join_set_columns(df: DataFrame, columns: list[str]) -> DataFrame:
        # Pivots are on side b. Join it last, when its skewed partitions are large enough for
        # Spark to split.
        for side in "ab":
            side_df = sets.select(
                col("set_id").alias(side), struct(*columns).alias(f"of_{side}")
            )
            df = df.join(side_df, side)
        return df

    size_a = col("of_a.size")
    size_b = col("of_b.size")
    prefix_cols = [f"prefix_{order}" for order in range(1, settings.orders)]
    # Any overlap outside the prefix intersection must lie in the suffix of one of the two sets.
    max_suffix_len = settings.least_overlap(greatest(size_a, size_b)) - 1
    candidates = join_set_columns(pairs, ["size", *prefix_cols])
    for prefix_col in prefix_cols:
        prefix_overlap = F.size(
            array_intersect(f"of_a.{prefix_col}", f"of_b.{prefix_col}")
        )
        candidates = candidates.filter(
            settings.suffices(prefix_overlap + max_suffix_len, size_a, size_b)
        )
    overlap = F.size(array_intersect("of_a.shared", "of_b.shared"))
    return (
        join_set_columns(candidates.select("a", "b"), ["size", "shared"])
        .filter(settings.suffices(overlap, size_a, size_b))
        .select("a", "b", (overlap / (size_a + size_b - overlap)).alias("jaccard"))
    )
