"""Near-duplicate text detection, using an inverted-index join on the coordinates of MinHash signatures.

1. Identical shingle sets are deduplicated, and each distinct set is indexed by its tokens: the (coordinate, value)
   pairs of its signature.
2. A similar pair collides in at least ``T`` posting lists, so it shares one that is not among either text's ``T - 1``
   longest. Only that prefix of short lists is merged. The long lists, typically from boilerplate, are skipped and
   probed only for candidates (Li, Lu and Lu, "Efficient merging and filtering algorithms", ICDE 2008).
3. Pairs with at least ``T`` collisions are verified against their full shingle sets.

The lists are merged in two passes to avoid all-pairs comparison within a large cluster of near-duplicates. First,
each text is compared only with the most typical text of its lists (its leader), and takes that label if they match.
Then the members of a list that lack its most common label are compared with all other members. The second pass
finds every remaining link, in cells of bounded size.

All joins on tokens, texts and groups are between materialized tables, so AQE can split skewed partitions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import map_texts
from hazeline.llm.columns import let, sanitize_text
from hazeline.llm.groups import assign_component_ids
from hazeline.llm.signatures import (
    CANDIDATES_SCHEMA,
    COORDINATE_MASK,
    LINKS_SCHEMA,
    MEMBER_WEIGHT,
    SIGNATURE_SCHEMA,
    SimilarityConfig,
)
from hazeline.operators.frames import quoted
from hazeline.operators.lookup import LookupTable
from hazeline.session import materialize_as_parquet


@dataclass(frozen=True)
class BlockSizes:
    """Block sizes that bound a task's memory when it compares two blocks. They do not affect the result.

    Attributes:
        sketches: Longer posting lists are split into blocks of about this many members for collision counting.
        shingles: Candidates are verified in blocks of about this many shingles.
    """

    sketches: int = 2048
    shingles: int = 250_000


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    blocks: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return one row per document with its integer id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the minimum id in the connected component, and the document with that id is ``kept``. Rows
    with a null id, null text or no words are never linked and are kept. Duplicate rows each produce an output
    row, and different texts with the same id count as linked. Empty input gives empty output, and other columns
    are ignored.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    texts = texts.withColumn("key", F.xxhash64("id", "text"))
    signatures = texts.select(
        "id",
        "key",
        map_texts(similarity.sign, "text", SIGNATURE_SCHEMA).alias("signed"),
    )
    signatures = materialize_as_parquet(signatures.select("id", "key", "signed.*"))
    can_link = F.isnotnull("id") & (F.col("n_shingles") > 0)
    distinct_sets = materialize_as_parquet(
        signatures.filter(can_link)
        .groupBy("digest")
        .agg(
            F.min(
                F.struct(F.col("id").alias("label"), "key", "n_shingles", "tokens")
            ).alias("first")
        )
        .select("digest", "first.*")
    )

    prefixes = materialize_as_parquet(_with_prefixes(distinct_sets, similarity))
    leader_links = _confirmed(
        _find_leader_candidates(prefixes, similarity, blocks), texts, similarity
    )
    relabelled = (
        prefixes.join(leader_links, "key", "left")
        .withColumn("label", F.coalesce("b", "label"))
        .drop("a", "b")
    )
    cross_label_links = _confirmed(
        _find_cross_label_candidates(
            materialize_as_parquet(relabelled), similarity, blocks
        ),
        texts,
        similarity,
    )

    exact_links = (
        signatures.filter(can_link)
        .join(distinct_sets, "digest")
        .select(F.col("id").alias("a"), F.col("label").alias("b"))
    )
    components = assign_component_ids(
        leader_links.union(cross_label_links).select("a", "b").union(exact_links)
    )
    component_id = F.coalesce("component_id", "id")
    return signatures.join(components, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that ``find_near_duplicate_groups`` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated. That step shuffles only the rows with duplicate ids.
    """
    groups = find_near_duplicate_groups(
        documents.select(id_column, text_column).toDF("doc_id", "text"), similarity
    )
    id_counts = materialize_as_parquet(groups.groupBy("doc_id", "kept").count())
    is_duplicate_id = F.col("kept") & (F.col("count") > 1)

    def filter_by_ids(condition: Column, how: str) -> DataFrame:
        ids = LookupTable(
            id_counts.filter(condition).select(F.col("doc_id").alias(id_column)),
            id_column,
        )
        return ids.attach_to(documents, how).select(*map(quoted, documents.columns))

    unique_id_rows = filter_by_ids(~F.col("kept") | is_duplicate_id, "left_anti")
    if id_counts.filter(is_duplicate_id).isEmpty():
        return unique_id_rows
    # Null ids never match in a join, so treat all such rows as having a duplicate id.
    duplicate_id_rows = filter_by_ids(is_duplicate_id, "left_semi").union(
        documents.filter(F.isnull(id_column))
    )
    return unique_id_rows.filter(F.isnotnull(id_column)).union(
        duplicate_id_rows.dropDuplicates([id_column, text_column])
    )


def _with_prefixes(distinct_sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the sets that share enough tokens to match, each with the ``prefix`` of its shortest posting lists.

    Singleton lists sort first, but are omitted because they produce no pairs. ``crowd`` is the length of the
    longest list in the prefix.
    """
    postings = distinct_sets.select("key", F.explode("tokens").alias("token"))
    token_counts = materialize_as_parquet(
        postings.groupBy("token").count().filter(F.col("count") > 1)
    )
    posting_lists = F.col("lists")
    prefix = F.slice(
        posting_lists, 1, F.size(posting_lists) - (similarity.min_matches - 1)
    )
    return (
        postings.join(token_counts, "token")
        .groupBy("key")
        .agg(F.collect_list(F.struct("count", "token")).alias("lists"))
        .filter(F.size(posting_lists) >= similarity.min_matches)
        .withColumn("lists", F.sort_array(posting_lists))
        .select(
            "key",
            prefix["token"].alias("prefix"),
            F.array_max(prefix["count"]).alias("crowd"),
            _typicality_score(posting_lists["count"]).alias("typicality"),
            F.transform(
                posting_lists["token"],
                lambda token: token.bitwiseAND(0x7FFFFFFF).cast("int"),
            ).alias("sketch"),
        )
        .join(distinct_sets.select("key", "label", "n_shingles"), "key")
    )


def _find_leader_candidates(
    prefixes: DataFrame, similarity: SimilarityConfig, blocks: BlockSizes
) -> DataFrame:
    """Pair each set with the most frequent leader of its prefix lists, if the pair meets the match threshold."""
    postings = prefixes.select(
        "key", "label", "typicality", F.explode("prefix").alias("token")
    )
    leaders = materialize_as_parquet(
        postings.groupBy("token").agg(
            F.min(F.struct(-F.col("typicality"), "label", "key"))["key"].alias("leader")
        )
    )
    leader_attributes = prefixes.select(
        F.col("key").alias("leader"),
        F.col("label").alias("leader_label"),
        F.col("sketch").alias("leader_sketch"),
        F.ceil(
            F.col("crowd") * (F.col("n_shingles") + MEMBER_WEIGHT) / blocks.shingles
        ).alias("blocks"),
    )
    pairs = materialize_as_parquet(
        postings.join(leaders, "token")
        .groupBy("key")
        .agg(F.mode("leader", deterministic=True).alias("leader"))
        .filter(F.col("key") != F.col("leader"))
        .join(prefixes, "key")
        .join(leader_attributes, "leader")
        .filter(
            F.size(F.array_intersect("sketch", "leader_sketch"))
            >= similarity.min_matches
        )
        .select(
            F.xxhash64("leader", F.pmod("key", "blocks")).alias("cell"),
            "key",
            "label",
            "leader",
            "leader_label",
        )
    )
    leader_rows = (
        pairs.select("cell", "leader", "leader_label")
        .distinct()
        .withColumn("partners", F.array())
    )
    return pairs.select(
        "cell", "key", "label", F.array("leader").alias("partners")
    ).union(leader_rows)


def _find_cross_label_candidates(
    prefixes: DataFrame, similarity: SimilarityConfig, blocks: BlockSizes
) -> DataFrame:
    """Find all pairs of sets with different labels that share a prefix list and meet the match threshold.

    Members with a list's most common label are already linked, so only the others probe. Each list is split into a
    grid of probe blocks by target blocks. This is nearly always one cell, or none if all members share a label.
    """
    postings = prefixes.select(
        "key", "label", "n_shingles", "sketch", F.explode("prefix").alias("token")
    )
    grids = materialize_as_parquet(
        postings.groupBy("token", "label")
        .count()
        .groupBy("token")
        .agg(
            F.max_by("label", "count").alias("commonest"),
            F.ceil((F.sum("count") - F.max("count")) / blocks.sketches).alias("height"),
            F.ceil(F.sum("count") / blocks.sketches).alias("width"),
        )
        .filter(F.col("height") > 0)
    )
    height = F.col("height")
    width = F.col("width")
    cell_index = F.col("place")
    probe_block = F.pmod("key", height)
    target_block = F.pmod("key", width)
    has_dominant_label = F.col("label") == F.col("commonest")
    target_cells = F.sequence(target_block, height * width - 1, width)
    probe_cells = F.sequence(probe_block * width, (probe_block + 1) * width - 1)
    cells = (
        LookupTable(grids, "token")
        .attach_to(postings, "inner")
        .withColumn(
            "place",
            F.explode(
                F.when(has_dominant_label, target_cells).otherwise(
                    F.array_union(target_cells, probe_cells)
                )
            ),
        )
        .select(
            F.xxhash64("token", cell_index).alias("cell"),
            F.col("token").bitwiseAND(COORDINATE_MASK).alias("coordinate"),
            (~has_dominant_label & (F.floor(cell_index / width) == probe_block)).alias(
                "is_probe"
            ),
            (cell_index % width == target_block).alias("is_target"),
            has_dominant_label.alias("is_settled"),
            *("key", "label", "n_shingles", "sketch"),
        )
    )
    return _partition_by_cell(cells).mapInArrow(
        lambda batches: similarity.count_collisions(batches, blocks.shingles),
        CANDIDATES_SCHEMA,
    )


def _confirmed(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidates against their full shingle sets. Each text is shuffled once per cell, not once per pair."""
    with_texts = LookupTable(candidates, "key").attach_to(
        texts.select("key", "text"), "inner", may_be_skewed=False
    )
    cells = _partition_by_cell(with_texts.withColumn("text", sanitize_text("text")))
    return materialize_as_parquet(cells.mapInArrow(similarity.confirm, LINKS_SCHEMA))


def _partition_by_cell(df: DataFrame) -> DataFrame:
    return df.repartition("cell").sortWithinPartitions("cell")


def _typicality_score(sorted_lengths: Column) -> Column:
    """Score a set by how many of its posting lists are close to their median length.

    The original text of a near-duplicate cluster appears only in that cluster's lists. Edits move a copy into
    shorter lists, and added boilerplate moves it into longer ones.
    """

    def sum_length_ratios(median: Column) -> Column:
        return F.aggregate(
            sorted_lengths,
            F.lit(0.0),
            lambda acc, x: acc + F.least(x / median, median / x),
        )

    return let(
        F.get(sorted_lengths, (F.size(sorted_lengths) / 2).cast("int")),
        sum_length_ratios,
    )
