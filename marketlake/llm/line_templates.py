"""Remove boilerplate lines whose template recurs across documents, using only Spark SQL.

Lines are parsed like log messages, with a fixed-depth parse tree. Tokens containing a digit are
masked, then lines are grouped by token count and by their leading tokens. Within a leaf, a token is
a variable field if its support (frequency at its position) is much lower than that of most tokens
in its line. This needs only counts, so unlike with a sequential parser, templates are independent
of row order and a leaf of any size is distributed across the cluster.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from marketlake.llm.steps import ROW_KEY, finish_step, join_rows, add_row_key
from marketlake.operators.frames import let
from marketlake.operators.joins import skew_join

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for detecting recurring line templates.

    A template recurs if it appears in at least ``min_documents`` distinct texts. ``leading_tokens``
    is the tree depth below the token count level. Lines with the same template match in at least a
    ``similarity`` fraction of their tokens, and in at least ``min_agreeing`` (or all, if fewer).
    """

    min_documents: int = 5
    leading_tokens: int = 2
    similarity: float = 0.6
    min_agreeing: int = 4


def _split_lines(text: Column | str) -> Column:
    return split(text, "\n")


def _mask_numeric_tokens(line: Column) -> Column:
    """Normalize whitespace and replace each token containing a digit with a wildcard.

    If over two thirds of the tokens contain digits, the line is treated as data and is not masked.
    """

    def mask_tokens(normalized: Column) -> Column:
        numeric_pattern = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
        is_data = 3 * regexp_count(normalized, lit(numeric_pattern)) > 2 * size(
            split(normalized, " ")
        )
        return when(is_data, normalized).otherwise(
            regexp_replace(normalized, numeric_pattern, WILDCARD)
        )

    needs_normalization = line.contains("  ") | line.rlike(r"[0-9\t-\r]")
    normalized = trim(regexp_replace(line, r"\s+", " "))
    return when(needs_normalization, mask_tokens(normalized)).otherwise(trim(line))


def _find_candidate_lines(keyed_docs: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return the location, ``leaf`` and ``line_hash`` of lines in leaves large enough to recur."""
    masked_line = col("masked")
    tree_path = [
        size(split(masked_line, " ")),
        substring_index(masked_line, " ", rule.leading_tokens),
    ]
    lines = finish_step(
        keyed_docs.select(
            *ROW_KEY, posexplode(_split_lines("row.text")).alias("line_number", "line")
        )
        .withColumn("masked", _mask_numeric_tokens(col("line")))
        .select(
            *ROW_KEY,
            "line_number",
            when(masked_line != "", xxhash64(*tree_path)).alias("leaf"),
            xxhash64(masked_line).alias("line_hash"),
        )
    )
    frequent_leaves = (
        lines.groupBy("leaf").count().where(col("count") >= rule.min_documents)
    )
    return finish_step(skew_join(lines, frequent_leaves.select("leaf"), "leaf"), lines)


def _build_template(tokens: Column, supports: Column, rule: TemplateRule) -> Column:
    """Build a line's template by replacing low-support tokens with wildcards.

    A token is replaced if its support is at most half the baseline: the n-th highest support in the
    line, where n is the number of tokens that ``rule`` requires to match.
    """
    num_tokens = size(supports)
    min_matching = greatest(
        ceil(num_tokens * rule.similarity), least(num_tokens, lit(rule.min_agreeing))
    )
    baseline_support = element_at(
        sort_array(supports, asc=False), min_matching.cast("int")
    )

    def mask_rare_tokens(baseline: Column) -> Column:
        return zip_with(
            tokens,
            supports,
            lambda token, support: when(2 * support > baseline, token).otherwise(
                WILDCARD
            ),
        )

    return array_join(let(baseline_support, mask_rare_tokens), " ")


def _attach_line_text(keyed_docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each distinct masked ``line`` with its ``leaf``, ``line_hash`` and ``texts`` count."""
    example = F.min(struct(*ROW_KEY, "line_number")).alias("example")
    per_text = lines.groupBy("leaf", "line_hash", "text_hash").agg(example)
    distinct_lines = per_text.groupBy("leaf", "line_hash").agg(
        count("*").alias("texts"), F.min("example").alias("example")
    )
    line_refs = collect_list(
        struct("leaf", "line_hash", "texts", "example.line_number")
    )
    examples = distinct_lines.groupBy("example.doc_id", "example.text_hash").agg(
        line_refs.alias("wanted")
    )

    def look_up_lines(all_lines: Column) -> Column:
        return transform(
            "wanted", lambda ref: ref.withField("line", all_lines[ref["line_number"]])
        )

    texts = join_rows(keyed_docs.select(*ROW_KEY, "row.text"), examples)
    line_texts = texts.select(
        inline(let(_split_lines("text"), look_up_lines))
    ).distinct()
    return finish_step(line_texts.withColumn("line", _mask_numeric_tokens(col("line"))))


def _extract_templates(line_texts: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return ``line_hash``, ``template`` and ``template_hash`` for each line."""
    tokens = split("line", " ")
    fields = line_texts.select("*", posexplode(tokens).alias("position", "token"))
    fields = fields.withColumn("field", xxhash64("leaf", "position", "token"))
    support_counts = fields.groupBy("field").agg(F.sum("texts").alias("support"))
    ordered_supports = sort_array(collect_list(struct("position", "support")))[
        "support"
    ]
    fields_by_line = skew_join(fields, support_counts, "field").groupBy("line_hash")
    parsed = line_texts.join(
        fields_by_line.agg(ordered_supports.alias("supports")), "line_hash"
    )
    template = _build_template(tokens, col("supports"), rule).alias("template")
    templates = parsed.select("line_hash", template)
    return finish_step(
        templates.withColumn("template_hash", xxhash64("template")), line_texts
    )


def _count_recurring_templates(
    keyed_docs: DataFrame, rule: TemplateRule
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the lines with their ``template_hash``, the templates, and recurring template counts."""
    lines = _find_candidate_lines(keyed_docs, rule)
    templates = _extract_templates(_attach_line_text(keyed_docs, lines), rule)
    parsed = skew_join(lines, templates.drop("template"), "line_hash")
    parsed = finish_step(parsed.select(*ROW_KEY, "line_number", "template_hash"), lines)
    template_docs = parsed.groupBy("template_hash", "text_hash").agg(
        F.min("doc_id").alias("doc_id")
    )
    first_doc = F.min(struct(col("doc_id").isNull(), *ROW_KEY)).alias("first")
    doc_counts = template_docs.groupBy("template_hash").agg(
        count("*").alias("documents"), first_doc
    )
    return parsed, templates, doc_counts.where(col("documents") >= rule.min_documents)


def find_recurring_templates(
    documents: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return each recurring ``template``, its distinct ``documents`` count and ``first_doc_id``."""
    _, templates, recurring = _count_recurring_templates(add_row_key(documents), rule)
    recurring_with_text = recurring.join(
        templates.drop("line_hash").distinct(), "template_hash"
    )
    return recurring_with_text.select(
        "template", "documents", col("first.doc_id").alias("first_doc_id")
    )


def strip_recurring_lines(
    documents: DataFrame, rule: TemplateRule = TemplateRule(), keep_first: bool = True
) -> DataFrame:
    """Return each ``row`` as a struct, its ``text`` without recurring lines, and ``removed_lines``.

    Exact duplicates count as one text and get the same edits, so duplication alone does not create
    boilerplate. With ``keep_first``, the text with the lowest id (nulls last) retains a template's
    lines, so that no template is removed from the corpus entirely.

    Lines are split on line feeds and may have any length. Blank lines and null or empty texts are
    preserved, as are rows with null ids and duplicate rows. Empty input gives an empty result.
    """
    keyed_docs = add_row_key(documents)
    parsed, _, recurring = _count_recurring_templates(keyed_docs, rule)
    lines_to_remove = skew_join(parsed, recurring, "template_hash")
    if keep_first:
        lines_to_remove = lines_to_remove.where(
            col("text_hash") != col("first.text_hash")
        )
    removals = finish_step(
        lines_to_remove.groupBy(*ROW_KEY).agg(collect_set("line_number").alias("gone"))
    )

    def rebuild_text(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "gone")
        return array_join(transform(line_numbers, lambda i: lines[i]), "\n")

    is_unchanged = col("gone").isNull()
    text = when(is_unchanged, col("row.text")).otherwise(
        let(_split_lines("row.text"), rebuild_text)
    )
    removed_count = when(is_unchanged, 0).otherwise(size("gone"))
    docs_with_removals = join_rows(keyed_docs, removals, "left")
    return docs_with_removals.select(
        "row", text.alias("text"), removed_count.alias("removed_lines")
    )


def drop_recurring_lines(
    documents: DataFrame, rule: TemplateRule = TemplateRule(), keep_first: bool = True
) -> DataFrame:
    """Apply ``strip_recurring_lines`` and drop the documents that become blank as a result."""
    stripped = strip_recurring_lines(documents, rule, keep_first)
    retained_docs = stripped.where(
        (col("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    return retained_docs.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
