import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.containment import ContainmentIndex
from shoptrail.llm.licenses import (
    MIN_HALF_BLOCK_WORDS,
    PHRASES,
    TEMPLATES,
    scan_licenses,
)
from shoptrail.llm.queries import license_labels
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_text,
    make_documents,
    lower_ascii,
    random_words,
)

SETS = st.lists(st.sets(st.integers(0, 9), min_size=1), max_size=8)
PERMISSION_TEMPLATE = next(
    template for template in TEMPLATES if template.startswith("Permission")
)


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force(text):
    words = tokenize_words(text)
    half_block = MIN_HALF_BLOCK_WORDS
    phrase_matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    templates = [
        (set(tokenize_words(template)), label) for template, label in TEMPLATES.items()
    ]
    containment_scores = [
        (
            start,
            label,
            Fraction(
                len(tokens.intersection(words[start : start + 2 * half_block])),
                len(tokens),
            ),
        )
        for start in range(0, max(len(words) - half_block, 1), half_block)
        for tokens, label in templates
    ]
    template_matches = [
        match for match in containment_scores if match[2] >= Fraction(9, 10)
    ]
    starts = [start for start, _ in phrase_matches]
    return (
        len(words),
        len(phrase_matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted({match[1] for match in phrase_matches})),
        ",".join(sorted({match[1] for match in phrase_matches + template_matches})),
        float(
            max([bool(phrase_matches), *(score for _, _, score in template_matches)])
        ),
        len({start for start, _, _ in template_matches}),
    )


@given(SETS, SETS, st.integers(1, 10))
@settings(max_examples=300, deadline=None)
def test_containment_join_matches_brute_force(sets, templates, threshold_tenths):
    entries = np.array(
        [(set_id, token) for set_id, tokens in enumerate(sets) for token in tokens] * 2,
        np.int64,
    )
    matches = ContainmentIndex(templates, Fraction(threshold_tenths, 10)).join(
        *entries.reshape(-1, 2).T
    )
    assert list(zip(*matches)) == [
        (set_id, template_id, len(tokens & template) / len(template))
        for set_id, tokens in enumerate(sets)
        for template_id, template in enumerate(templates)
        if 10 * len(tokens & template) >= threshold_tenths * len(template)
    ]


def test_labels_phrase_and_template_matches(spark):
    texts = [
        "Licensed under CC BY-NC 4.0. ALL\nrights_reserved; cc by",
        PERMISSION_TEMPLATE.replace("hereby", "now").replace(" a ", "\n # a "),
        "not cc",
        "by all rights reservedé",
        None,
    ]
    assert_rows_equal(
        scan_licenses(make_documents(spark, texts).coalesce(1)).drop("text"),
        [
            (0, 12, 3, 2, 10, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0, 1),
            (1, 27, 0, None, None, "", "mit", 23 / 24, 1),
            (2, 2, 0, None, None, "", "", 0.0, 0),
            (3, 4, 0, None, None, "", "", 0.0, 0),
            (4, 0, 0, None, None, "", "", 0.0, 0),
        ],
    )


def test_detects_license_notice_at_any_offset(spark):
    starts = [*range(70), 50_000]
    notices = [
        as_text(
            [*random_words(1, start), PERMISSION_TEMPLATE, *random_words(2, start % 40)]
        )
        for start in starts
    ]
    texts = notices + EDGE_CASE_TEXTS
    expected = [(doc_id, *brute_force(text)) for doc_id, text in enumerate(texts)]
    assert all(row[6] == "mit" for row in expected[: len(notices)])
    assert_rows_equal(
        scan_licenses(make_documents(spark, texts)).drop("text"), expected
    )


def test_custom_phrases_and_templates_override_defaults(spark):
    docs = make_documents(spark, ["cc by: use for staff only"])
    scanned_df = scan_licenses(
        docs, phrases={}, templates={"only for staff use": "staff"}
    )
    assert_rows_equal(scanned_df.select("n_base", "labels"), [(0, "staff")])
    assert_rows_equal(
        scan_licenses(docs, {}, {}).select("n_words", "labels"), [(6, "")]
    )
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(docs, templates={"...": "dots"})


def test_sample_labels_match_brute_force(spark, sample_data, sample_documents):
    expected = [(doc.doc_id, *brute_force(doc.text)) for doc in sample_documents]
    assert_rows_equal(license_labels(spark, sample_data), expected)
