"""Redact personal data and the terms that could be used to re-identify it.

Masking an address is not enough if a rare name next to it co-occurs with that address throughout the
corpus. Following Sánchez and Batet ("C-sanitized: a privacy model for document redaction and
sanitization", 2016), a protected entity ``e`` has information content ``IC(e) = -log p(e)``, of which
a term ``t`` reveals ``PMI(e, t) = log(p(e, t) / (p(e) p(t)))``. Their ratio is the term's *disclosure*
risk: 0 if it reveals nothing, and 1 if it co-occurs with the entity in every document containing the term.

Probabilities are fractions of all documents. In a document that mentions an entity, each nearby term
whose disclosure risk reaches a threshold is generalised to its class or removed at every occurrence.
Documents that mention no entity are left unchanged.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    length,
    lit,
    log,
    sha2,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallygrid.llm.corpus import (
    Columns,
    rows_to_columns,
    map_texts,
    read_corpus_table,
    stage,
    apply_text_udf,
    text_key,
    total,
    valid_utf8_text,
)
from tallygrid.llm.identifiers import (
    PREFILTER_PATTERN,
    KINDS,
    Span,
    canonical_form,
    find_identifiers,
)
from tallygrid.llm.words import Ragged, hash_terms
from tallygrid.operators.skew import broadcast_if_small, join_lookup

_CONTEXT_SCHEMA = "key binary, entity long, terms array<long>"
_SANITISED_SCHEMA = (
    "struct<text: string, spans: array<struct<kind: string, start: long, end: long>>>"
)
_WORD = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class SanitisationPolicy:
    """Protected entities and disclosure risk thresholds."""

    # Case-insensitive names or phrases to protect in addition to the direct identifiers.
    protected_names: tuple[str, ...] = ()
    generalise_at: float = 0.8
    remove_at: float = 0.95
    # A term co-occurs with an entity if it is at most this many words from a mention.
    context_words: int = 20
    # Whether a pair must co-occur in two distinct texts. If False, every rare word near an entity mentioned
    # only once is also flagged: searching the corpus for it reveals the entity, but it is often a false positive.
    needs_recurrence: bool = True


def compute_disclosure_risks(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return the maximum ``disclosure`` risk for any nearby entity, per text ``key`` and hashed ``term``.

    An entity mentioned in every document has zero information content and is ignored.
    """
    texts = docs.select(valid_utf8_text().alias("text"))
    n_docs = texts.count()
    keyed_texts = texts.withColumn("key", text_key())
    contexts = stage(
        map_texts(keyed_texts, partial(_extract_contexts, policy), _CONTEXT_SCHEMA),
        "contexts",
    )
    mentions = contexts.select("key", "entity", explode("terms").alias("term"))

    cooccurrences = (
        mentions.groupBy("entity", "term")
        .agg(
            count("*").alias("with_both"),
            (F.min(xxhash64("key")) < F.max(xxhash64("key"))).alias("recurs"),
        )
        .where(col("recurs") | lit(not policy.needs_recurrence))
    )
    entity_counts = contexts.groupBy("entity").agg(count("*").alias("with_entity"))
    term_counts = (
        map_texts(texts, _count_terms, "term long, n long")
        .groupBy("term")
        .agg(F.sum("n").alias("with_term"))
    )
    information_content = log(n_docs / col("with_entity"))
    mutual_information = information_content + log(col("with_both") / col("with_term"))
    risks = join_lookup(
        join_lookup(cooccurrences, entity_counts, ["entity"]), term_counts, ["term"]
    ).select(
        "entity",
        "term",
        try_divide(mutual_information, information_content).alias("disclosure"),
    )
    risky_terms = join_lookup(
        mentions,
        risks.where(col("disclosure") >= policy.generalise_at),
        ["entity", "term"],
        "inner",
    )
    return risky_terms.groupBy("key", "term").agg(
        F.max("disclosure").alias("disclosure")
    )


def with_sanitised_text(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each ``row`` of ``docs`` as a struct, with its sanitised ``text`` and redacted ``spans``.

    Spans are ordered by kind (the identifiers, ``name``, ``generalised``, ``removed``) and start offset, in
    code points of the original text. A null text stays null, with no spans. Duplicate rows count as separate
    documents in the probabilities, but not as distinct texts for the recurrence check.
    """
    redaction = struct("term", (col("disclosure") >= policy.remove_at).alias("remove"))
    redactions = (
        compute_disclosure_risks(docs, policy)
        .groupBy("key")
        .agg(collect_list(redaction).alias("rulings"))
    )
    redactions = stage(redactions, "risky-terms")
    keyed_docs = docs.select(struct("*").alias("row"), text_key().alias("key"))
    joined = join_lookup(
        keyed_docs,
        broadcast_if_small(redactions, total(redactions, size("rulings"))),
        ["key"],
    )
    udf_args = valid_utf8_text("row.text"), col("rulings")
    result = apply_text_udf(
        docs.sparkSession,
        partial(_sanitise_batch, policy),
        _SANITISED_SCHEMA,
        *udf_args,
    )
    return joined.select("row", result.alias("result")).select(
        "row", coalesce("result.text", "row.text").alias("text"), "result.spans"
    )


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return ``docs`` with ``text`` sanitised. If present, ``n_chars`` is recomputed for modified texts."""
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = when(size("spans") > 0, updated_row).otherwise(col("row"))
    return with_sanitised_text(docs, policy).select(row.alias("row")).select("row.*")


def _hash_terms_int64(texts: pa.Array) -> Ragged:
    return hash_terms(texts).view(np.int64)


def _count_terms(batch: pa.RecordBatch) -> Columns:
    terms, counts = np.unique(
        _hash_terms_int64(batch["text"]).distinct().values, return_counts=True
    )
    return {"term": terms, "n": counts}


def _find_mentions(
    policy: SanitisationPolicy, texts: pa.Array
) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the row index, text and entity spans for each text that mentions an entity."""
    names_pattern = "|".join(
        map(
            re.escape,
            sorted(filter(None, policy.protected_names), key=len, reverse=True),
        )
    )
    for row in (
        range(len(texts))
        if names_pattern
        else np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN)).tolist()
    ):
        text = texts[row].as_py()
        name_matches = (
            re.finditer(rf"(?<!\w)(?:{names_pattern})(?!\w)", text, re.IGNORECASE)
            if names_pattern
            else ()
        )
        if spans := [
            *find_identifiers(text),
            *(Span("name", *match.span()) for match in name_matches),
        ]:
            yield row, text, spans


def _split_around_spans(text: str, spans: list[Span]) -> tuple[list[str], list[Span]]:
    """Return the text around the spans, and the spans sorted by position. Overlaps produce an empty gap."""
    sorted_spans = sorted(spans, key=lambda span: (span.start, -span.end))
    gaps, cursor = [], 0
    for span in sorted_spans:
        gaps.append(text[cursor : span.start])
        cursor = max(cursor, span.end)
    return [*gaps, text[cursor:]], sorted_spans


def _extract_contexts(policy: SanitisationPolicy, batch: pa.RecordBatch) -> Columns:
    """Return one row per document and entity, with the distinct terms near the entity's mentions."""
    documents = [
        (row, text, *_split_around_spans(text, spans))
        for row, text, spans in _find_mentions(policy, batch["text"])
    ]
    terms = _hash_terms_int64(
        pa.array(
            [gap for _, _, gaps, _ in documents for gap in gaps], pa.large_string()
        )
    )
    contexts, first_gap = [], 0
    for row, text, gaps, spans in documents:
        start, *offsets, end = terms.bounds[
            first_gap : first_gap + len(gaps) + 1
        ].tolist()
        first_gap += len(gaps)
        terms_by_entity: dict[int, set[int]] = {}
        for span, offset in zip(spans, offsets):
            window = terms.values[
                max(start, offset - policy.context_words) : min(
                    end, offset + policy.context_words
                )
            ]
            terms_by_entity.setdefault(
                xxhash.xxh3_64_intdigest(canonical_form(text, span)) >> 1, set()
            ).update(window.tolist())
        contexts += [
            (batch["key"][row].as_py(), entity, list(context))
            for entity, context in terms_by_entity.items()
        ]
    return rows_to_columns(contexts, "key", "entity", "terms")


def _sanitise_batch(
    policy: SanitisationPolicy, texts: pa.Array, rulings: pa.Array
) -> list[tuple[str | None, list[Span]]]:
    """Return each document's sanitised text (``None`` if unchanged) and redacted spans."""
    results = [(None, [])] * len(texts)
    for row, text, spans in _find_mentions(policy, texts):
        if remove_by_term := {
            redaction["term"]: redaction["remove"]
            for redaction in rulings[row].as_py() or ()
        }:
            spans += sorted(_find_risky_spans(text, spans, remove_by_term))
        gaps, sorted_spans = _split_around_spans(text, spans)
        results[row] = (
            "".join(
                gap + _get_placeholder(text, span)
                for gap, span in zip(gaps, sorted_spans)
            )
            + gaps[-1],
            spans,
        )
    return results


def _find_risky_spans(
    text: str, entity_spans: list[Span], remove_by_term: dict[int, bool]
) -> Iterator[Span]:
    is_masked = np.zeros(len(text), bool)
    for span in entity_spans:
        is_masked[span.start : span.end] = True
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    words = list(
        _WORD.finditer(
            np.where(is_masked, np.uint32(ord(" ")), code_points)
            .tobytes()
            .decode("utf-32-le")
        )
    )
    terms = _hash_terms_int64(pa.array([word[0] for word in words], pa.large_string()))
    for position, term in zip(terms.rows.tolist(), terms.values.tolist()):
        if term in remove_by_term:
            yield Span(
                "removed" if remove_by_term[term] else "generalised",
                *words[position].span(),
            )


def _get_placeholder(text: str, span: Span) -> str:
    if span.kind == "removed":
        return ""
    if span.kind != "generalised":
        return f"[{span.kind.upper()}]"
    term = text[span.start : span.end]
    if term.isalpha():
        return "[WORD]" if term.islower() else "[NAME]"
    return "[NUMBER]" if term.isdigit() else "[CODE]"


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind and all disclosing spans, without requiring recurrence."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return with_sanitised_text(docs, SanitisationPolicy(needs_recurrence=False)).select(
        "row.doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        sha2(_format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )
