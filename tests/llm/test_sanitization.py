"""Tests for redacting PII and disclosive terms. All names, addresses and numbers are fictitious."""

import re
from hashlib import sha256
from math import log2
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logsentry.llm import queries
from logsentry.llm.identifiers import PREFILTER_PATTERN, find_identifiers
from logsentry.llm.sanitization import sanitize
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support.results import collect_by_key, collect_sorted_rows


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 a.b+c@mail.example.org.", [("email", 2, 24)]),
        ("a@b c@d.e@f.g", [("email", 4, 9)]),
        (
            "192.0.2.255 192.0.2.256 999.192.0.2.1 0192.0.2.1",
            [("ip", 0, 11), ("ip", 38, 48)],
        ),
        (
            "4111 1111-1111 1111, 4111111111111112, 1 4111111111111111",
            [("card", 0, 19)],
        ),
        ("+1 (202) 555-0143. +1 555 0143", [("phone", 0, 17)]),
        ("+378282246310005", [("card", 1, 16), ("phone", 0, 16)]),
    ],
)
def test_find_identifiers_returns_expected_spans(text, expected):
    assert find_identifiers(text) == expected


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from([*"a1.@+- _", "1.", "25", "b.c"])).map("".join))
def test_optimised_patterns_match_reference_regexes(text):
    spans = find_identifiers(text)
    email_matches = re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text
    )
    ip_matches = re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
    assert [span for span in spans if span.kind in ("email", "ip")] == [
        *(("email", *match.span()) for match in email_matches),
        *(
            ("ip", *m.span())
            for m in ip_matches
            if max(map(int, m[0].split("."))) <= 255
        ),
    ]
    assert not spans or re.search(PREFILTER_PATTERN, text)


def test_disclosive_terms_are_generalised_or_redacted(documents):
    ann_texts = [
        f"The Kowalczyk{separator}zyxwv office: ann@example.org. Kowalczyk!"
        for separator in " /"
    ]
    unrelated_texts = [f"The kowtow office {i} is shut." for i in range(40)]
    bob_text = "The unique office: bob@example.org"
    sanitized = collect_by_key(
        sanitize(documents([*ann_texts, bob_text, bob_text, *unrelated_texts])),
        "doc_id",
        "clean_text",
    )
    assert [sanitized[doc_id] for doc_id in range(len(sanitized))] == [
        "The Kow* [term] office: [email]. Kow*!",
        "The Kow*/[term] office: [email]. Kow*!",
        *["The [term] office: [email]"] * 2,
        *unrelated_texts,
    ]


@pytest.mark.parametrize(("strictness", "term"), [(1.3, "rash"), (1.4, "[term]")])
def test_threshold_is_entity_information_content_divided_by_strictness(
    documents, strictness, term
):
    # Of 32 documents, 2 contain the entity "pox" and 4 the term "rash": IC is 4 bits and PMI is 3.
    # The word "a" occurs only with the entity, so its PMI is the full 4 bits.
    texts = ["Pox rash a", "pox rash b", "rash c", "rash d", *["well"] * 28]
    sanitized = collect_by_key(
        sanitize(documents(texts), ["POX"], strictness), "doc_id", "clean_text"
    )
    assert (sanitized[0], sanitized[2]) == (f"[protected] {term} [term]", "rash c")


@pytest.mark.parametrize("copies", [1, 50])
def test_detects_disclosure_from_single_distinct_text(documents, copies):
    texts = [*["Ask Kowalczyk: ann@example.org"] * copies, *["Ask us"] * 200]
    sanitized = collect_by_key(sanitize(documents(texts)), "doc_id", "clean_text")
    assert set(sanitized.values()) == {"Ask [term]: [email]", "Ask us"}


def test_redacts_term_regardless_of_distance_from_entity(documents):
    filler = "and so on " * 30
    adjacent_texts = [f"Kowalczyk{separator}ann@example.org" for separator in " /"]
    distant_texts = [
        f"Kowalczyk {filler}ann@example.org",
        f"Nowak {filler}bob@example.org",
    ]
    sanitized = collect_by_key(
        sanitize(documents([*distant_texts, *adjacent_texts, *[filler] * 40])),
        "doc_id",
        "clean_text",
    )
    assert sanitized[0] == sanitized[1] == f"[term] {filler}[email]"


def test_term_spans_match_brute_force(documents):
    rng = Random(3)
    entities = [f"p{i}" for i in range(40)]
    tokenized_docs = [
        [f"w{int(rng.paretovariate(0.6))}" for _ in range(40)]
        + rng.sample(entities, rng.choice([0, 0, 1, 3]))
        for _ in range(100)
    ]
    tokenized_docs += [*tokenized_docs[:10], ["@"]]

    def doc_fraction(*words):
        return sum(
            all(word in tokens for word in words) for tokens in tokenized_docs
        ) / len(tokenized_docs)

    def discloses(term, entity):
        pmi = log2(
            doc_fraction(term, entity) / doc_fraction(term) / doc_fraction(entity)
        )
        return term not in entities and pmi * 1.25 >= -log2(doc_fraction(entity))

    texts = [" ".join(tokens) for tokens in tokenized_docs]
    spans = collect_by_key(sanitize(documents(texts), entities), "doc_id", "spans")
    for doc_id, tokens in enumerate(tokenized_docs):
        term_spans = [span for span in spans[doc_id] if span["kind"] == "term"]
        actual = [texts[doc_id][span["start"] : span["end"]] for span in term_spans]
        assert actual == [
            t for t in tokens if any(discloses(t, e) for e in entities if e in tokens)
        ]


def test_handles_edge_case_and_very_long_rows(documents):
    long_text = "a" * 500_000 + " @ " + "7" * 100_000 + ".1.1.1 "
    rows = [
        (None, "192.0.2.1"),
        *enumerate(EDGE_CASE_TEXTS),
        *[(9, long_text + "+378282246310005")] * 2,
    ]
    assert collect_sorted_rows(
        sanitize(documents(rows)).select("doc_id", "clean_text")
    ) == [
        (None, "[ip]"),
        *((doc_id, text or "") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        *[(9, "[term] @ [term].1.1.1 [phone]")] * 2,
    ]
    assert sanitize(documents([])).isEmpty()


def test_report_sorts_spans_by_start_then_kind(spark, documents, tmp_path):
    docs_df = documents(["é 192.0.2.1@example.org", None])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    identifier_spans = "email:2:23,ip:2:11"
    assert collect_by_key(queries.personal_data(spark, str(tmp_path))) == {
        0: (
            1,
            1,
            0,
            0,
            sha256(identifier_spans.encode()).hexdigest(),
            f"term:0:1,{identifier_spans}",
        ),
        1: (0, 0, 0, 0, sha256(b"").hexdigest(), ""),
    }
