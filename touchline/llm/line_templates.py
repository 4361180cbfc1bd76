"""Boilerplate line removal using templates from a fixed-depth parse tree, as in log parsing (He et al., 2017).

Words containing digits are masked as ``<*>``, and each line is routed to a leaf by its word count and leading words.
A line's words are then ranked by how many lines in the leaf have the same word at the same position. The most frequent
are treated as constants, and the rest are masked as variable fields. Lines whose template occurs in enough documents
are dropped. Ranks are stable as the corpus grows, whereas every field value would eventually exceed a fixed count.

A log parser finds variable fields by comparing each line with earlier ones. Using counts instead makes the result
independent of row order and partitioning, and no step needs to process an entire leaf in a single task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.sql import exprs
from touchline.llm.batches import unique_column_name
from touchline.runtime import broadcast_if_small, materialize_to_parquet

WILDCARD = "<*>"

MIN_DOCS = 10
LEADING_WORDS = 2
MIN_SIMILARITY = 0.6

Grouping = Callable[[DataFrame], DataFrame]


def find_recurring_lines(
    docs: DataFrame,
    min_docs: int = MIN_DOCS,
    leading_words: int = LEADING_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return lines whose ``template`` occurs in ``n_docs`` >= ``min_docs`` documents.

    Rows are keyed by ``text_key`` and ``line_no``. ``text_key`` is the MD5 of the document text, so exact duplicates
    count as one document and ids are ignored. Line numbers start at 0, and blank lines have no template.

    A template keeps the most frequent ``min_similarity`` fraction of a line's words, including ties. A line is
    generalised only if each of those words occurs in at least ``min_docs`` lines of its leaf. In lines that contain
    only numbers, the numbers are treated as ordinary words.
    """
    lines = _with_line_shapes(docs)
    leaf = _leaf_key(leading_words)
    frequent_leaves = materialize_to_parquet(
        _filter_by_doc_frequency(lines.select("*", leaf), "leaf", min_docs).select(
            "leaf"
        )
    )
    frequent_leaf_lines = lines.select("*", leaf).join(
        broadcast_if_small(frequent_leaves, row_bytes=32), "leaf", "left_semi"
    )
    # No step after a join relies on partitioning by its join key, and the other side is materialized. This lets
    # adaptive query execution split a skewed leaf, line or template across tasks.
    candidates = materialize_to_parquet(
        frequent_leaf_lines.drop("leaf")
        .distinct()
        .withColumn("shape_key", F.xxhash64("shape"))
    )
    templates = materialize_to_parquet(
        _extract_templates(candidates, leaf, min_docs, min_similarity)
    )
    matched = candidates.join(templates.hint("merge"), "shape_key", "left")
    matched = materialize_to_parquet(
        matched.select(
            "text_key", "line_no", F.coalesce("template", "shape").alias("template")
        )
    )
    recurring_templates = materialize_to_parquet(
        _filter_by_doc_frequency(matched, "template", min_docs)
    )
    return matched.join(recurring_templates.hint("merge"), "template").select(
        "text_key", "line_no", "template", "n_docs"
    )


def drop_recurring_lines(
    docs: DataFrame,
    min_docs: int = MIN_DOCS,
    leading_words: int = LEADING_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    families: Grouping | None = None,
) -> DataFrame:
    """Remove the lines found by ``find_recurring_lines`` from ``text`` and add their count as ``n_dropped_lines``.

    In a large cluster of near-duplicates every line recurs, so all members end up empty. To preserve one, pass as
    ``families`` a function that assigns each ``doc_id`` a ``component_id``, such as ``near_duplicate_groups``. The text
    with the smallest id then keeps lines shared by at least ``min_docs`` members, unless they still recur when the
    cluster is counted as one document.

    All rows are preserved regardless of id. Null text stays null, and a text with every line removed becomes empty.
    """
    key_col, line_numbers_col = (
        unique_column_name(docs, name) for name in ("text_key", "line_numbers")
    )
    lines = find_recurring_lines(docs, min_docs, leading_words, min_similarity)
    if families is not None:
        lines = _without_family_lines(
            docs, materialize_to_parquet(lines), families, min_docs
        )
    lines_to_drop = lines.groupBy(F.col("text_key").alias(key_col))
    lines_to_drop = materialize_to_parquet(
        lines_to_drop.agg(
            F.sort_array(F.collect_list("line_no")).alias(line_numbers_col)
        )
    )
    n_lines = lines_to_drop.agg(F.sum(F.size(line_numbers_col))).first()[0] or 0
    joined_docs = docs.join(
        broadcast_if_small(lines_to_drop, n_lines),
        _text_key() == F.col(key_col),
        "left",
    )

    # Slice the ranges between consecutive dropped lines, which takes linear time no matter how many are dropped.
    retained_slices = (
        f"zip_with(array_prepend({line_numbers_col}, -1), array_append({line_numbers_col}, size(lines)),"
        " (above, below) -> slice(lines, above + 2, below - above - 1))"
    )
    cleaned_text = F.expr(
        rf"transform(array(split(text, '\n')), lines -> array_join(flatten({retained_slices}), '\n'))[0]"
    )
    has_recurring_lines = F.col(line_numbers_col).isNotNull()
    output_cols = {
        "text": F.when(has_recurring_lines, cleaned_text).otherwise(F.col("text")),
        "n_dropped_lines": F.when(has_recurring_lines, F.size(line_numbers_col))
        .otherwise(0)
        .cast("long"),
    }
    return joined_docs.withColumns(output_cols).drop(key_col, line_numbers_col)


def _without_family_lines(
    docs: DataFrame, lines: DataFrame, families: Grouping, min_docs: int
) -> DataFrame:
    """Exclude each cluster representative's lines that recur only because of its own cluster.

    ``lines`` holds the recurring lines and should already be materialized.
    """
    text_keys = broadcast_if_small(
        materialize_to_parquet(lines.select("text_key").distinct())
    )
    texts = docs.select(_text_key().alias("text_key"), "doc_id", "text").join(
        text_keys, "text_key", "left_semi"
    )
    # Cluster texts using surrogate ids, since document ids may be null or duplicated.
    text_id = F.xxhash64("text_key").alias("doc_id")
    clusters = materialize_to_parquet(
        families(texts.select(text_id, "text")).select("doc_id", "component_id")
    )
    members = (
        texts.groupBy("text_key")
        .agg(F.min("doc_id").alias("first_id"))
        .select("*", text_id)
    )
    members = materialize_to_parquet(members.join(clusters.hint("merge"), "doc_id"))

    representative_key = F.expr(
        "min_by(text_key, struct(first_id IS NULL, first_id, text_key)) AS text_key"
    )
    representatives = members.groupBy("component_id").agg(representative_key)
    lines = lines.withColumn("template", F.xxhash64("template"))
    member_counts = lines.join(members.hint("merge"), "text_key").groupBy(
        "component_id", "template", "n_docs"
    )
    member_counts = member_counts.agg(F.count_distinct("doc_id").alias("n_members"))
    cluster_templates = member_counts.filter(
        f"n_members >= {min_docs} AND n_docs - n_members + 1 < {min_docs}"
    )
    lines_to_keep = materialize_to_parquet(
        cluster_templates.join(representatives.hint("merge"), "component_id").select(
            "text_key", "template"
        )
    )
    return lines.join(
        broadcast_if_small(lines_to_keep), ["text_key", "template"], "left_anti"
    )


def _text_key() -> Column:
    return F.unhex(F.md5("text"))


def _with_line_shapes(docs: DataFrame) -> DataFrame:
    """Return each non-blank line's ``shape``: its text with whitespace normalised and numbers masked."""
    texts = docs.select(_text_key().alias("text_key"), "text")
    lines = texts.select(
        "text_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    normalised_line = F.trim(F.regexp_replace("line", r"\s+", " "))
    shape = (
        F.when(
            ~F.col("line").rlike(r"[0-9\x09-\x0D]") & ~F.col("line").contains("  "),
            F.trim("line"),
        )
        .when(~F.col("line").rlike(r"(?<!\S)[^\s0-9]++(?!\S)"), normalised_line)
        .otherwise(
            F.regexp_replace(normalised_line, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", WILDCARD)
        )
    )
    # Wrap the shape in a generator so that Spark does not re-evaluate it for every downstream filter.
    return lines.select(
        "text_key", "line_no", F.explode(F.array(shape)).alias("shape")
    ).filter("shape != ''")


def _leaf_key(leading_words: int) -> Column:
    n_spaces = "octet_length(shape) - octet_length(replace(shape, ' ', ''))"
    return F.expr(
        f"xxhash64({n_spaces}, substring_index(shape, ' ', {leading_words})) AS leaf"
    )


def _filter_by_doc_frequency(
    lines: DataFrame, key_col: str, min_docs: int
) -> DataFrame:
    counts = lines.groupBy(key_col).agg(
        F.count_distinct(F.xxhash64("text_key")).alias("n_docs")
    )
    return counts.filter(F.col("n_docs") >= min_docs)


def _extract_templates(
    lines: DataFrame, leaf: Column, min_lines: int, min_similarity: float
) -> DataFrame:
    """Return the ``template`` for each ``shape_key`` that has variable fields and enough constant words.

    Each distinct shape is split into words once and weighted by the number of documents that contain it.
    """
    shapes = materialize_to_parquet(_filter_by_doc_frequency(lines, "shape", 1))
    shapes = shapes.select(
        *exprs("xxhash64(shape) AS shape_key", "split(shape, ' ') AS words"),
        "n_docs",
        leaf,
    )
    fields = shapes.selectExpr(
        "shape_key", "n_docs", "leaf", "posexplode(words) AS (place, word)"
    )
    fields = fields.withColumn("field", F.xxhash64("leaf", "place", "word"))
    counts = (
        fields.groupBy("field")
        .agg(F.sum("n_docs").alias("n_lines"))
        .filter(f"n_lines >= {min_lines}")
    )
    # Most words in ordinary prose are too rare to be constants, so collect only the few frequent ones per shape.
    frequent_fields = fields.join(
        broadcast_if_small(materialize_to_parquet(counts), row_bytes=32), "field"
    )
    frequent_fields = frequent_fields.groupBy("shape_key").agg(
        F.collect_list(F.struct("n_lines", "place")).alias("common")
    )

    min_constants = f"greatest(int(ceil({min_similarity} * size(words))), 1)"
    candidates = shapes.join(frequent_fields.hint("merge"), "shape_key").filter(
        f"size(common) >= {min_constants}"
    )
    # Use generators so that each line's ranking is computed once rather than for every word and filter.
    candidates = candidates.selectExpr(
        "*",
        f"explode(slice(sort_array(common.n_lines, false), {min_constants}, 1)) AS fewest",
    )
    constant_positions = (
        "sort_array(filter(common, word -> word.n_lines >= fewest).place)"
    )
    candidates = candidates.selectExpr(
        "*", f"explode(array({constant_positions})) AS places"
    ).filter("size(places) < size(words)")
    template_segments = (
        "zip_with(array_prepend(places, -1), array_append(places, size(words)),"
        f" (last, next) -> array_append(array_repeat('{WILDCARD}', next - last - 1), get(words, next)))"
    )
    return candidates.selectExpr(
        "shape_key", f"array_join(flatten({template_segments}), ' ') AS template"
    )
