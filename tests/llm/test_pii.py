"""Tests for PII detection and redaction. All addresses and numbers in this file are synthetic."""

from __future__ import annotations

import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm.pii.detection import calibrate_threshold, fit_pii_detector
from tabwright.llm.pii.examples import generate_examples
from tabwright.llm.pii.spans import strict_spans
from tests.llm import brute_force
from tests.llm.corpora import documents, collect_results

FRAGMENTS = [
    "a",
    "é",
    "😀",
    "_",
    "@",
    "b.c",
    ".",
    " ",
    "-",
    "+1",
    "(",
    "0",
    "7.1",
    "256",
    "0000",
    "4242",
    "٣",
]


@pytest.fixture(scope="module")
def detector():
    return fit_pii_detector()


@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
@settings(deadline=None, max_examples=500)
def test_strict_spans_match_reference_patterns_and_are_always_retained(detector, text):
    (strict,), (detected,) = detector.spans(pa.array([text]))
    assert strict == brute_force.strict_spans(text)
    assert set(strict) <= set(detected)


def test_strict_spans_handle_adjacent_addresses():
    for text in ("a@b.c_d@e.f", "a@b.c@d.e", "@a.b@c.d", "1.2.3.4.5.6.7.8 999.1.1.1.1"):
        assert strict_spans(text) == brute_force.strict_spans(text)


def test_precision_and_recall_on_held_out_sentences(detector):
    texts, true_spans = zip(*generate_examples(1000, seed=99))
    strict, detected = detector.spans(pa.array(texts))
    is_correct = [
        span in truth
        for truth, base, spans in zip(true_spans, strict, detected)
        for span in set(spans) - set(base)
    ]
    is_recalled = [
        span in spans
        for truth, base, spans in zip(true_spans, strict, detected)
        for span in set(truth) - set(base)
    ]
    assert (
        len(is_recalled) > 300
        and np.mean(is_correct) > 0.97
        and np.mean(is_recalled) > 0.92
    )


def test_redaction_depends_on_format_and_context(spark, detector):
    non_pii_texts = [
        None,
        "",
        "Order 8005550199 shipped on 2021-03-04 12:30:45.",
        "ISBN 978-3-16-148410-0, 1914-1918",
    ]
    expected = {text: text for text in non_pii_texts} | {
        "😀 Write to kim [at] example [dot] org.": "😀 Write to <EMAIL>.",
        "Call 8005550199 or (212) 555-0147 now": "Call <PHONE> or <PHONE> now",
        "From 192.0.2.17 4242424242424242 was charged": "From <IP> <CARD> was charged",
        "rené.m@example.com via 2001:db8::7": "<EMAIL> via <IP>",
    }
    rows = [(None, text) for text in expected] * 2
    redacted_df = detector.redact(documents(spark, rows, "redacted"))
    assert collect_results(redacted_df, "redacted") == Counter(
        (*row, expected[row[1]]) for row in rows
    )


def test_span_offsets_use_code_points(spark, detector):
    docs_df = documents(spark, [(1, "😀 a@b.co"), (2, None)], "pii_spans")
    spans = (("email", 2, 8),)
    actual = collect_results(detector.find(docs_df), "strict_spans", "pii_spans")
    assert actual == Counter([(1, "😀 a@b.co", spans, spans), (2, None, (), ())])
    assert detector.find(docs_df.limit(0)).collect() == []


@pytest.mark.parametrize("unit", ["a", "7", "a.", ":", "@", "+"])
def test_long_repetitive_input_takes_linear_time(detector, unit):
    text = unit * 300_000 + " a@b.co"
    start_time = time.process_time()
    assert detector.spans(pa.array([text]))[0] == [
        [("email", len(text) - 6, len(text))]
    ]
    assert time.process_time() - start_time < 20


def test_higher_target_probability_increases_threshold():
    margins = np.arange(8.0)
    labels = np.array([0, 0, 1, 0, 0, 1, 1, 1], bool)
    assert [
        calibrate_threshold(margins, labels, probability) for probability in (0.2, 0.5)
    ] == [1.5, 4.5]
