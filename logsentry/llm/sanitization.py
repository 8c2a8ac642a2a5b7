"""Redact personal data and the terms that could disclose it.

Direct identifiers are the protected entities. Following Sanchez and Batet (2016), a term t
discloses an entity c if their pointwise mutual information approaches the information content of
c: PMI(c; t) >= IC(c) / strictness. Probabilities are relative document frequencies in the corpus.
"""

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    explode,
    first,
    least,
    lit,
    log2,
    when,
)

from logsentry.llm import batches
from logsentry.llm.corpus import join_on_document_key, document_key, select_texts
from logsentry.llm.identifiers import PREFILTER_PATTERN, Span, find_identifiers
from logsentry.sources.scratch import stage, staged

_SEPARATORS = batches.ASCII_NON_ALPHANUMERIC
_TERM_PATTERN = re.compile(f"[^{re.escape(_SEPARATORS.decode())}]+")
_STEM_CHARS = 3
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_KEY_SCHEMA = "key struct<doc_id: long, text_hash: long>"
_LOW_32_BITS_MASK = (1 << 32) - 1


def sanitize(
    documents: DataFrame,
    protected_terms: Collection[str] = (),
    strictness: float = 1.25,
) -> DataFrame:
    """Redact entities and disclosing terms, returning `(doc_id, spans, clean_text)` for every row.

    Terms are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
    Entities are the direct identifiers and the single words in `protected_terms`; each is replaced
    by its kind in brackets. A term and an entity co-occur when they appear in the same document,
    and a single text is enough to establish a disclosure. In every document containing the entity,
    a disclosing term is generalised to its first three characters plus `*`, or replaced by `[term]`
    if it is too short or would still disclose. Documents without an entity are never changed.

    `spans` lists `(kind, start, end)` in code points, sorted by start and then in the order email,
    ip, card, phone, protected, term; spans of different kinds may overlap. Null text is treated as
    empty. Each duplicate row counts as a document and produces its own output row. Empty input
    returns no rows.
    """
    rows = select_texts(documents)
    extractor = _TermExtractor(protected_terms)
    prefilter_patterns = [
        PREFILTER_PATTERN,
        *(f"(?i:{term})" for term in sorted(extractor.protected)),
    ]
    may_contain_entity = col("text").rlike("|".join(prefilter_patterns))
    candidate_docs = rows.filter(may_contain_entity)
    contents = batches.map_batches(
        candidate_docs.select(document_key().alias("key"), "text"),
        extractor.contents,
        f"{_KEY_SCHEMA}, entities array<string>, terms array<string>",
    )
    disclosing_terms = _find_disclosing_terms(rows, contents, strictness)
    redact_udf = batches.batch_udf(
        extractor.rewrite, f"spans {_SPANS_SCHEMA}, clean_text string"
    )
    redacted = join_on_document_key(candidate_docs, disclosing_terms).select(
        "doc_id", redact_udf("text", "terms").alias("new")
    )
    unchanged = rows.filter(~may_contain_entity).select(
        "doc_id",
        array().cast(_SPANS_SCHEMA).alias("spans"),
        col("text").alias("clean_text"),
    )
    return redacted.select("doc_id", "new.*").unionByName(unchanged)


@staged
def _find_disclosing_terms(
    rows: DataFrame, contents: DataFrame, strictness: float
) -> DataFrame:
    """Return, per document `key`, the plain and generalised `terms` that disclose its entities."""
    information_content = log2(rows.count() / col("n_entity"))

    def is_disclosing(n_both: Column) -> Column:
        pmi = information_content + log2(n_both / col("n_term"))
        return (pmi > 0) & (pmi * strictness >= information_content)

    contents = stage(contents).withColumn("text_hash", col("key.text_hash"))
    distinct_texts = stage(
        contents.groupBy("text_hash").agg(
            count("*").alias("copies"),
            *(first(c).alias(c) for c in ("entities", "terms")),
        )
    )
    term_counts = stage(
        batches.map_batches(
            rows,
            _count_document_frequencies,
            "term string, n long",
            batches.LARGE_BATCH_SIZE,
        )
        .groupBy("term")
        .agg(F.sum("n").alias("n_term"))
    )
    terms = distinct_texts.select("text_hash", explode("terms").alias("term"))
    # Prune by the upper bound on co-occurrences: a pair that fails it also fails with its true count.
    candidates = stage(
        terms.join(term_counts.hint("shuffle_hash"), "term")
        .join(_extract_entity_mentions(distinct_texts), "text_hash")
        .filter(is_disclosing(least("n_entity", "n_term")))
    )
    disclosures = stage(
        candidates.groupBy("entity", "term", "n_entity", "n_term")
        .agg(F.sum("copies").alias("n_both"))
        .filter(is_disclosing(col("n_both")))
        .select("entity", "term")
    )
    disclosing_terms = candidates.join(disclosures, ["entity", "term"])
    disclosing_terms = stage(
        disclosing_terms.groupBy("text_hash").agg(collect_set("term").alias("terms"))
    )
    return (
        contents.select("key", "text_hash")
        .distinct()
        .join(disclosing_terms, "text_hash")
        .drop("text_hash")
    )


def _extract_entity_mentions(distinct_texts: DataFrame) -> DataFrame:
    """Return each text's entities, with their document frequency as `n_entity`.

    Entities unique to one text all have the same counts, so they collapse into one placeholder.
    This avoids a cross product between a long list of addresses and the text's terms.
    """
    mentions = distinct_texts.select(
        "text_hash", "copies", explode("entities").alias("entity")
    )
    entity_counts = stage(
        mentions.groupBy("entity").agg(F.sum("copies").alias("n_entity"))
    )
    placeholder = concat(lit("#"), col("text_hash").cast("string"))
    entity = when(col("n_entity") == col("copies"), placeholder).otherwise(
        col("entity")
    )
    return stage(
        mentions.join(entity_counts, "entity").withColumn("entity", entity).distinct()
    )


def _extract_term_occurrences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return plain and generalised terms, and distinct `text_index << 32 | term_index` pairs."""
    words = batches.split_words(texts, _SEPARATORS)
    terms = words.values.dictionary_encode()
    stems = pc.utf8_slice_codeunits(terms.dictionary, 0, _STEM_CHARS)
    stems = pc.binary_join_element_wise(stems, "*", "").dictionary_encode()
    term_pairs = batches.distinct(
        batches.segment_ids(words.bounds) << 32 | terms.indices.to_numpy()
    )
    stem_ids = stems.indices.to_numpy()[term_pairs & _LOW_32_BITS_MASK] + len(
        terms.dictionary
    )
    stem_pairs = batches.distinct(term_pairs & ~_LOW_32_BITS_MASK | stem_ids)
    return pa.concat_arrays([terms.dictionary, stems.dictionary]), np.append(
        term_pairs, stem_pairs
    )


def _count_document_frequencies(batch: pa.RecordBatch) -> dict:
    """Count the documents in a batch that contain each plain or generalised term."""
    terms, pairs = _extract_term_occurrences(batch["text"])
    return {"term": terms, "n": np.bincount(pairs & _LOW_32_BITS_MASK)}


def _generalize_term(term: str) -> str:
    return term[:_STEM_CHARS] + "*"


def _ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


class _TermExtractor:
    """Extracts and redacts entities and other terms in individual texts."""

    def __init__(self, protected_terms: Collection[str]) -> None:
        self.protected = {_ascii_lower(term) for term in protected_terms}
        if not all(map(_TERM_PATTERN.fullmatch, self.protected)):
            raise ValueError("each protected term must be a single word")

    def contents(self, batch: pa.RecordBatch) -> dict:
        """Return the distinct entities and terms of each document that contains an entity."""
        entities_by_row = {}
        for row, text in enumerate(
            map(_ascii_lower, batches.to_python_strings(batch["text"]))
        ):
            if mentions := self._entities(text):
                entities_by_row[row] = sorted(
                    {text[start:end] for _, start, end in mentions}
                )
        matched_docs = batch.take(np.array(list(entities_by_row), np.int64))
        terms, pairs = _extract_term_occurrences(matched_docs["text"])
        pairs.sort()
        offsets = np.searchsorted(pairs >> 32, np.arange(len(matched_docs) + 1))
        terms = batches.pack_lists(terms.take(pairs & _LOW_32_BITS_MASK), offsets)
        return {
            "key": matched_docs["key"],
            "entities": list(entities_by_row.values()),
            "terms": terms,
        }

    def rewrite(self, texts: pa.Array, disclosing_terms: pa.Array) -> list[dict]:
        pairs = zip(batches.to_python_strings(texts), disclosing_terms.to_pylist())
        return [self._rewrite(text, set(terms or ())) for text, terms in pairs]

    def _rewrite(self, text: str, disclosing_terms: set[str]) -> dict:
        spans, words = self._read(_ascii_lower(text))
        spans += [
            Span("term", *word.span()) for word in words if word[0] in disclosing_terms
        ]
        spans.sort(key=lambda span: span.start)
        parts, cursor = [], 0
        for kind, start, end in spans:
            generalized = _generalize_term(text[start:end])
            is_safe = (
                end - start > _STEM_CHARS
                and _ascii_lower(generalized) not in disclosing_terms
            )
            if start >= cursor:
                parts += [
                    text[cursor:start],
                    generalized if kind == "term" and is_safe else f"[{kind}]",
                ]
            cursor = max(cursor, end)
        return {"spans": spans, "clean_text": "".join(parts) + text[cursor:]}

    def _entities(self, text: str) -> list[Span]:
        words = _TERM_PATTERN.finditer(text) if self.protected else ()
        protected_spans = [
            Span("protected", *word.span())
            for word in words
            if word[0] in self.protected
        ]
        return find_identifiers(text) + protected_spans

    def _read(self, text: str) -> tuple[list[Span], list[re.Match]]:
        """Return the entity mentions in a lowercased text and, if it has any, its other terms."""
        mentions = self._entities(text)
        if not mentions:
            return [], []
        words = _TERM_PATTERN.finditer(text)
        entity_mask = bytearray(len(text))
        for _, start, end in mentions:
            entity_mask[start:end] = b"\1" * (end - start)
        return mentions, [
            word for word in words if entity_mask.find(1, *word.span()) < 0
        ]
