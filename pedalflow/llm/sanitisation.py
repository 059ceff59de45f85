"""Information-theoretic PII sanitisation, using only built-in DataFrame functions.

Based on Sánchez and Batet, "C-sanitized: A Privacy Model for Document Redaction and Sanitization" (2016). Masking
an email address is not enough if a surname that almost always co-occurs with it stays in the text. Each identifier
is therefore a protected entity e, and a term t discloses the fraction PMI(e; t) / IC(e) of its information, where

    IC(e) = -log p(e)        PMI(e; t) = log p(e | t) - log p(e)

with probabilities estimated from document frequencies. Terms that reach a disclosure threshold are generalised or
removed. If the association has enough support, this also applies to documents that contain no identifier.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.corpus import (
    DOC_KEY,
    select_keyed_texts,
    with_columns_evaluated_once,
)
from pedalflow.llm.identifiers import PATTERNS, find_identifiers, locate_matches, search
from pedalflow.operators.skew import salted_join
from pedalflow.sources.scratch import lookup_table, materialize

# Matches an alphanumeric token unless address or number punctuation connects it to another one.
TERM_PATTERN = (
    r"(?<![\pL\pM\pN])(?<![\pL\pM\pN][.@_%+])\pL[\pL\pM\pN]*+(?![.@_%+][\pL\pM\pN])"
)
# Replacement text for each span kind. Spans with the same start offset are sorted in this order.
REPLACEMENTS = {kind: f"[{kind.upper()}]" for kind in PATTERNS} | {
    "generalised": "[TERM]",
    "removed": "",
}
# Broadcast at most this many of the most frequent short terms, so they never become skewed join keys.
COMMON_TERMS, SHORT_TERM_BYTES = 1 << 19, 24
_SPANS_SCHEMA = "array<struct<start: long, end: long, kind: string>>"


@dataclass(frozen=True)
class DisclosureLimits:
    """Thresholds for deciding when a term discloses an entity.

    A term and an entity co-occur if they appear anywhere in the same document. Co-occurrence in fewer than
    `min_support` distinct texts may be chance, so the term is then sanitised only in documents containing the entity.
    """

    generalise_from: float = 0.9
    remove_from: float = 0.98
    min_support: int = 3


DEFAULT_LIMITS = DisclosureLimits()


def sanitise(docs: DataFrame, limits: DisclosureLimits = DEFAULT_LIMITS) -> DataFrame:
    """Return doc_id, `spans` of (start, end, kind) in code points, and the sanitised `text` for each input row.

    Identifiers are replaced with their kind in brackets, generalised terms with `[TERM]`, and removed terms are
    deleted. Spans of different kinds may overlap. Null text is treated as empty and has no spans. Rows with null or
    duplicate ids are preserved, each with the result for its own text. Other columns are ignored.
    """
    keyed_docs = select_keyed_texts(docs)
    identifiers = materialize(find_identifiers(keyed_docs))
    term_spans = _find_term_spans(keyed_docs, identifiers, limits)
    preceding_window = (
        Window.partitionBy(*DOC_KEY)
        .orderBy("start", "order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_by_doc = (
        identifiers.select(term_spans.columns)
        .union(term_spans)
        .withColumn("order", F.array_position(F.lit(list(REPLACEMENTS)), F.col("kind")))
        .withColumn(
            "covered", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
        )
        .groupBy(*DOC_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "order", "end", "kind", "covered"))
            ).alias("found")
        )
    )
    spans = F.transform("found", lambda span: span.dropFields("order", "covered"))
    return keyed_docs.join(lookup_table(spans_by_doc), DOC_KEY, "left").select(
        "doc_id",
        F.coalesce(spans, F.array().cast(_SPANS_SCHEMA)).alias("spans"),
        _redact_spans(F.col("text"), F.col("found")).alias("text"),
    )


def find_sensitive_terms(
    docs: DataFrame, limits: DisclosureLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the lowercase terms that `sanitise` redacts corpus-wide, with maximum `disclosure` and action `kind`."""
    keyed_docs = select_keyed_texts(docs)
    identifiers = materialize(find_identifiers(keyed_docs))
    supported_terms = _get_supported_terms(
        _find_disclosing_terms(
            keyed_docs, identifiers, _compute_document_frequencies(keyed_docs), limits
        ),
        limits,
    )
    return supported_terms.select(
        "term",
        "disclosure",
        _redaction_action(F.col("disclosure"), limits).alias("kind"),
    )


def _extract_terms() -> Column:
    return F.transform(
        F.regexp_extract_all("text", F.lit(TERM_PATTERN), 0), lambda term: F.lower(term)
    )


def _compute_document_frequencies(keyed_docs: DataFrame) -> DataFrame:
    """Count the documents containing each term. Duplicate rows count once, as they do for entities."""
    duplicates = lookup_table(
        keyed_docs.groupBy(*DOC_KEY)
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
    )
    weight = (1 / F.coalesce("copies", F.lit(1))).alias("share")
    terms = keyed_docs.join(duplicates, DOC_KEY, "left").select(
        weight, F.explode(F.array_distinct(_extract_terms())).alias("term")
    )
    return materialize(
        terms.groupBy("term").agg(
            F.round(F.sum("share")).cast("long").alias("with_term")
        )
    )


def _filter_common_terms(term_counts: DataFrame) -> DataFrame:
    total_count = term_counts.select(F.sum("with_term")).first()[0] or 0
    is_short = F.octet_length("term") <= SHORT_TERM_BYTES
    return term_counts.where(
        (F.col("with_term") > max(total_count / COMMON_TERMS, 1)) & is_short
    )


def _disclosure_score(n_docs: int) -> Column:
    # Smooth with one pseudo-document containing the term but not the entity, so low counts do not imply certainty.
    information = F.log((n_docs + 1) / F.col("with_entity"))
    return (
        F.log(F.col("with_both") / (F.col("with_term") + 1)) + information
    ) / information


def _get_document_entities(identifiers: DataFrame) -> DataFrame:
    """Return one row per document and `entity`, with the entity's document frequency in `with_entity`.

    Entities that appear in exactly the same documents have identical disclosure scores, so they are merged. This
    avoids a row explosion when a long list of addresses is joined with the document's terms.
    """
    mentions = identifiers.select(
        *DOC_KEY, _normalize_identifier(F.col("kind"), F.col("value")).alias("name")
    ).distinct()
    entities = materialize(
        mentions.groupBy("name").agg(
            F.count("*").alias("with_entity"),
            F.bit_xor(F.xxhash64(*DOC_KEY)).alias("entity"),
        )
    )
    return materialize(
        salted_join(mentions, entities, ["name"], "with_entity").drop("name").distinct()
    )


def _find_disclosing_terms(
    keyed_docs: DataFrame,
    identifiers: DataFrame,
    term_counts: DataFrame,
    limits: DisclosureLimits,
) -> DataFrame:
    """Find the terms in each document that disclose one of its entities, with their `disclosure` and `support`."""
    n_docs = keyed_docs.select(*DOC_KEY).distinct().count()
    doc_entities = _get_document_entities(identifiers)
    # A term above this document frequency cannot reach the threshold, even if it is in all of the entity's documents.
    min_confidence = F.pow(
        F.col("with_entity") / (n_docs + 1), 1 - limits.generalise_from
    )
    max_doc_freq = F.col("with_entity") / min_confidence
    freq_limits = lookup_table(
        doc_entities.groupBy(*DOC_KEY).agg(F.max(max_doc_freq).alias("ceiling"))
    )
    doc_terms = (
        keyed_docs.join(freq_limits, DOC_KEY)
        .select(
            *DOC_KEY,
            "ceiling",
            F.explode(F.array_distinct(_extract_terms())).alias("term"),
        )
        .join(F.broadcast(_filter_common_terms(term_counts)), "term", "left")
        .where("with_term IS NULL OR with_term <= ceiling")
        .drop("with_term")
    )
    rare_terms = (
        salted_join(doc_terms, term_counts, ["term"], "with_term")
        .where("with_term <= ceiling")
        .drop("ceiling")
    )
    cooccurrences = materialize(
        rare_terms.distinct()
        .join(doc_entities, DOC_KEY)
        .where(F.col("with_term") <= max_doc_freq)
    )
    pair_cols = ["entity", "term", "with_entity", "with_term"]
    disclosing_pairs = materialize(
        cooccurrences.groupBy(*pair_cols, "variant")
        .agg(F.count("*").alias("copies"))
        .groupBy(*pair_cols)
        .agg(F.sum("copies").alias("with_both"), F.count("*").alias("support"))
        .withColumn("disclosure", _disclosure_score(n_docs))
        .where(F.col("disclosure") >= limits.generalise_from)
    )
    return materialize(
        salted_join(
            cooccurrences.select(*DOC_KEY, "entity", "term"),
            disclosing_pairs,
            pair_cols[:2],
            "with_both",
        )
    )


def _get_supported_terms(
    disclosing_terms: DataFrame, limits: DisclosureLimits
) -> DataFrame:
    supported_terms = disclosing_terms.where(F.col("support") >= limits.min_support)
    return supported_terms.groupBy("term", "with_term").agg(
        F.max("disclosure").alias("disclosure")
    )


def _redaction_action(disclosure: Column, limits: DisclosureLimits) -> Column:
    return F.when(disclosure >= limits.remove_from, "removed").otherwise("generalised")


def _normalize_identifier(kind: Column, value: Column) -> Column:
    """Return a canonical key shared by differently formatted versions of an identifier."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return F.concat_ws(
        ":", kind, F.when(kind.isin("card", "phone"), digits).otherwise(F.lower(value))
    )


def _find_term_spans(
    keyed_docs: DataFrame, identifiers: DataFrame, limits: DisclosureLimits
) -> DataFrame:
    """Find spans of disclosing terms in their entities' documents, or corpus-wide for terms with enough support."""
    term_counts = _compute_document_frequencies(keyed_docs)
    columns = [*DOC_KEY, "index", "disclosure"]
    disclosing_terms = _find_disclosing_terms(
        keyed_docs, identifiers, term_counts, limits
    )
    indexed_terms = F.posexplode(_extract_terms()).alias("index", "term")

    local_terms = lookup_table(
        disclosing_terms.groupBy(*DOC_KEY, "term").agg(
            F.max("disclosure").alias("disclosure")
        )
    )
    affected_docs = keyed_docs.join(
        lookup_table(disclosing_terms.select(*DOC_KEY).distinct()), DOC_KEY, "semi"
    )
    local_matches = affected_docs.select(*DOC_KEY, indexed_terms).join(
        local_terms, [*DOC_KEY, "term"]
    )

    supported_terms = lookup_table(_get_supported_terms(disclosing_terms, limits))
    safe_terms = F.broadcast(
        _filter_common_terms(term_counts)
        .join(supported_terms, "term", "anti")
        .select("term")
    )
    occurrences = keyed_docs.select(*DOC_KEY, indexed_terms).join(
        safe_terms, "term", "anti"
    )
    global_matches = salted_join(occurrences, supported_terms, ["term"], "with_term")

    matches = local_matches.select(columns).union(global_matches.select(columns))
    actions = matches.groupBy(*DOC_KEY, "index").agg(
        _redaction_action(F.max("disclosure"), limits).alias("kind")
    )
    return _with_offsets(materialize(actions), keyed_docs)


def _with_offsets(actions: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    """Replace each term's `index` with its start and end offsets, computed only for the affected documents."""
    term_indices = lookup_table(
        actions.groupBy(*DOC_KEY).agg(
            F.sort_array(F.collect_list("index")).alias("wanted")
        )
    )
    search_results = with_columns_evaluated_once(
        keyed_docs.join(term_indices, DOC_KEY),
        kind=F.lit("term"),
        search=search(TERM_PATTERN),
    )
    return (
        locate_matches(search_results)
        .drop("kind")
        .join(actions, [*DOC_KEY, "index"])
        .select(*DOC_KEY, "start", "end", "kind")
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace the spans in the text. A span starting before its `covered` offset only extends the previous redaction.

    The text is sliced as UTF-32, whose fixed width gives access to any code point without a scan.
    """
    replacements = F.create_map(
        *(F.lit(part) for pair in REPLACEMENTS.items() for part in pair)
    )

    def apply_replacements(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.substring(utf32_text, 4 * start + 1, 4 * (end - start)), "UTF-32"
            )

        def redact_span(span: Column) -> Column:
            replaced = F.concat(
                slice_text(span["covered"], span["start"]), replacements[span["kind"]]
            )
            return F.when(span["start"] >= span["covered"], replaced)

        return F.concat(
            F.array_join(F.transform(spans, redact_span), ""),
            slice_text(F.array_max(spans["end"]), F.length(text)),
        )

    return F.when(spans.isNull(), text).otherwise(
        F.transform(F.array(F.encode(text, "UTF-32")), apply_replacements)[0]
    )
