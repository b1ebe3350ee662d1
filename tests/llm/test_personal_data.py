"""Test detection and redaction of PII and revealing terms. All personal data here is synthetic."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formsift.llm import jobs
from formsift.llm.identifiers import entity, find_identifiers
from formsift.llm.personal_data import (
    DisclosurePolicy,
    find_personal_data,
    find_revealing_terms,
    sanitise,
)
from tests.llm.corpus import (
    create_documents_df,
    preserves_other_columns,
    edge_case_documents,
    load_sample_documents,
)

_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_TEXT_FRAGMENTS = [
    *"a@.-_+ (é0",
    "a@b.c",
    "1.2.",
    "255",
    "256",
    "0000",
    "4111 1111",
    "11111111",
    "+49",
]


def plain_search(text: str) -> list[tuple]:
    """Return the identifier spans in a text, using the unoptimised reference regexes."""
    spans = []
    for kind, pattern in _PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
            luhn_sum = sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
            )
            if (
                kind == "email"
                or (
                    kind == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return spans


def brute_force_disclosures(
    texts: list[str], policy: DisclosurePolicy
) -> dict[str, float]:
    """Return each revealing term's disclosure score by counting all entity-term co-occurrences."""
    entity_counts = Counter()
    term_counts = Counter()
    pair_counts = Counter()
    support = Counter()
    for text, n_rows in Counter(texts).items():
        spans, words = find_identifiers(text), list(re.finditer(r"[^\W_]+", text))
        masked_offsets = {pos for span in spans for pos in range(span.start, span.end)}
        entities = {entity(text, span) for span in spans}
        terms = {w[0].lower() for w in words}
        unmasked_terms = {
            w[0].lower() for w in words if masked_offsets.isdisjoint(range(*w.span()))
        }
        entity_counts.update(dict.fromkeys(entities, n_rows))
        term_counts.update(dict.fromkeys(terms, n_rows))
        pair_counts.update(dict.fromkeys(itertools.product(entities, terms), n_rows))
        support.update(itertools.product(entities, unmasked_terms))
    scores = {}
    for (entity_key, term), n_texts in support.items():
        prior = entity_counts[entity_key] / len(texts)
        if n_texts >= policy.min_support and prior < 1:
            disclosure = math.log(
                pair_counts[entity_key, term] / term_counts[term] / prior
            ) / -math.log(prior)
            scores[term] = max(disclosure, scores.get(term, disclosure))
    return {
        term: score for term, score in scores.items() if score >= policy.generalise_from
    }


def _build_corpus() -> list:
    """Zoë only comes with the address, Quillfeather nearly so, and the other words everywhere."""
    rng = random.Random(0)
    filler = [
        " ".join(rng.sample("write to me at the lab".split(), 5)) for _ in range(200)
    ]
    texts = [
        f"Zoë Quillfeather at zq@example.com {words} no{n}"
        for n, words in enumerate(filler)
    ]
    texts = [*texts[:10], "à Quillfeather", *filler, *3 * ["rarity 192.0.2.1"]]
    return [
        *enumerate(texts, 1000),
        (1500, "+4111 1111 1111 1111 or +1 192.0.2.255 55"),
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=14).map("".join))
def test_find_identifiers_matches_reference_regexes(text):
    assert find_identifiers(text) == plain_search(text)


def test_find_identifiers_is_fast_on_long_character_runs():
    text = "a" * 500_000 + " @ " + "1" * 500_000 + " " + "0" * 5000 + "1.2.3.4"
    assert [span.kind for span in find_identifiers(text)] == ["ip"]


def test_disclosure_equals_pmi_over_information_content(spark):
    documents = _build_corpus()
    rows_by_term = {
        row.term: row
        for row in find_revealing_terms(create_documents_df(spark, documents)).collect()
    }
    assert {term: row.kind for term, row in rows_by_term.items()} == {
        "zoë": "removed",
        "quillfeather": "generalised",
    }
    prior = 10 / len(documents)
    expected = math.log(10 / 11 / prior) / -math.log(prior)
    assert rows_by_term["quillfeather"].disclosure == pytest.approx(expected)


def test_redacts_revealing_terms_globally_and_preserves_clean_texts(spark):
    documents = (
        _build_corpus() + edge_case_documents() + 2 * [(None, "from 192.0.2.1!")]
    )
    rows = sanitise(create_documents_df(spark, documents)).collect()
    assert preserves_other_columns(rows)

    def redact(text: str) -> str:
        for old, new in (
            ("4111 1111 1111 1111", "[card]"),
            ("+1 192.0.2.255 55", "[phone]"),
            ("192.0.2.1", "[ip]"),
            ("zq@example.com", "[email]"),
            ("Quillfeather", "[name]"),
            ("Zoë", ""),
        ):
            text = text.replace(old, new)
        return text

    expected = Counter((doc_id, text and redact(text)) for doc_id, text in documents)
    assert Counter((row.doc_id, row.text) for row in rows) == expected


@pytest.mark.parametrize("n_near", [0, 6])
def test_redacts_name_far_from_its_identifier(spark, n_near):
    gaps = [(1 if n < n_near else 500) * "and so on " + f"no{n}" for n in range(10)]
    clean_texts = 100 * ["and so on"]
    texts = [f"Quillfeather {gap} zq@example.com" for gap in gaps] + clean_texts
    rows = sanitise(create_documents_df(spark, list(enumerate(texts)))).collect()
    assert [row.text for row in sorted(rows)] == [
        f" {gap} [email]" for gap in gaps
    ] + clean_texts


def test_name_inside_its_email_address_does_not_lower_disclosure(spark):
    texts = [
        f"{'Quillfeather' * (n < 3)} no{n} quillfeather@example.com" for n in range(10)
    ]
    terms_df = find_revealing_terms(
        create_documents_df(spark, list(enumerate(texts + 100 * ["and so on"])))
    )
    assert [tuple(row) for row in terms_df.collect()] == [
        ("quillfeather", 1.0, "removed")
    ]


@pytest.mark.parametrize(
    "policy", [DisclosurePolicy(), DisclosurePolicy(0.6, min_support=2)]
)
def test_pruning_preserves_all_revealing_terms(spark_at_scale, policy):
    rng = random.Random(0)
    texts = [[f"w{rng.randrange(150)}" for _ in range(40)] for _ in range(400)]
    for n in range(30):
        entity_texts = rng.sample(texts, 1 + n % 15)
        for words in entity_texts:
            words += [f"p{n}@example.com", f"192.0.2.{n}"][: 1 + n % 2]
        for n_noise in range(5):
            for words in entity_texts[rng.randrange(2) :] + rng.sample(texts, n_noise):
                words.insert(0, f"Zoë{n}x{n_noise}")
    texts = [" ".join(words) for words in texts + texts[:40]]
    rows = find_revealing_terms(
        create_documents_df(spark_at_scale, list(enumerate(texts))), policy
    ).collect()
    expected = brute_force_disclosures(texts, policy)
    assert len(expected) > 20
    assert {row.term: row.disclosure for row in rows} == pytest.approx(expected)


def test_entity_in_every_document_has_no_revealing_terms(spark):
    docs_df = create_documents_df(
        spark, [(n, f"footer {n} a@example.com") for n in range(5)]
    )
    assert [row.revealing for row in find_personal_data(docs_df).collect()] == 5 * [[]]
    assert find_personal_data(create_documents_df(spark, [])).collect() == []


def test_job_reports_identifiers_in_sample(spark, sample_dir):
    texts = dict(load_sample_documents(sample_dir))
    rows = jobs.personal_data_spans(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = plain_search(texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in _PATTERNS
        ]
