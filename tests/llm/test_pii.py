"""All addresses, numbers and credentials in this file are synthetic test data."""

import hashlib
import re
import time
from collections import Counter
from random import Random

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.arrays import sigmoid
from milepost.llm.boosting import fit_calibration, fit_trees, precision_threshold
from milepost.llm.jobs import build_pii_detector, personal_data_spans
from milepost.llm.pii import Detector, redact_documents, train_detector
from milepost.llm.pii_examples import generate_example, generate_synthetic_examples
from milepost.llm.pii_spans import (
    PREFILTER_PATTERN,
    find_candidate_spans,
    find_rule_spans,
)
from tests.builders import make_arrow_table, row_multiset, write_sources
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    get_physical_plan,
    random_words,
)

FRAGMENTS = [
    *"ab_@.+-() é01",
    "25",
    "256",
    "007",
    "1.2.",
    "a@b.c",
    "4111 1111 ",
    "11111111",
    " dot ",
    " at ",
    "[at]",
]


def find_expected_matches(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def luhn_checksum(value):
        return (
            sum(
                sum(divmod(digit * (1 + position % 2), 10))
                for position, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and not luhn_checksum(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    rng = Random(11)
    return build_pii_detector(
        make_documents_df(
            spark, [(doc_id, " ".join(random_words(rng, 200))) for doc_id in range(100)]
        )
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_rule_spans_match_reference_regexes(text):
    assert find_rule_spans(text) == find_expected_matches(text)
    assert re.search(PREFILTER_PATTERN, text) or not [
        *find_rule_spans(text),
        *find_candidate_spans(text),
    ]


def test_prefilter_matches_all_candidate_email_variants():
    at_variants = ["@", " @ ", " at ", "[at]", " [at] ", "(at)", " (at) "]
    dot_variants = [
        ".",
        " dot ",
        "[dot]",
        " [dot] ",
        "(dot)",
        " (dot) ",
        "[dot)",
        " (dot]",
    ]
    texts = [
        apply_case(f"jane{at}example{dot}com")
        for at in at_variants
        for dot in dot_variants
        for apply_case in (str, str.upper, str.title)
    ]
    candidates = [text for text in texts if any(find_candidate_spans(text))]
    assert {"jane at example [dot] com", "jane at example(dot)com"} <= set(candidates)
    assert [
        text
        for text in candidates
        if not pc.match_substring_regex(text, PREFILTER_PATTERN).as_py()
    ] == []


def test_redacts_email_with_only_dot_bracketed(spark, detector):
    docs = make_documents_df(
        spark,
        [
            (1, "write to jane at example [dot] com today"),
            (2, "write to jane at example(dot)com"),
        ],
    )
    redacted = [row.text for row in redact_documents(docs, detector).collect()]
    assert redacted == ["write to [EMAIL] today", "write to [EMAIL]"]


@pytest.mark.parametrize("unit", ["a", "1", "a.", "a@", "1.", "+1", "(1", "a:", "a-"])
def test_scans_repetitive_text_in_linear_time(unit):
    text = unit * 100_000 + " @ 0"
    start = time.process_time()
    find_rule_spans(text)
    sum(1 for _ in find_candidate_spans(text))
    assert time.process_time() - start < 10


def test_trees_learn_feature_interaction_and_calibrate_to_label_noise():
    rng = np.random.default_rng(12)
    features = rng.uniform(-1, 1, (6000, 4))
    true_labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0)
    noisy_labels = true_labels ^ (rng.random(len(features)) < 0.1)
    margins = fit_trees(
        features[:4000], noisy_labels[:4000], trees=20, depth=3, rate=0.3
    ).margins(features[4000:])
    assert np.mean((margins > 0) == true_labels[4000:]) > 0.95

    slope, intercept = fit_calibration(5 * margins, noisy_labels[4000:])
    assert sigmoid(slope * 5 * margins + intercept)[
        margins > 0
    ].mean() == pytest.approx(0.9, abs=0.04)


def test_selects_lowest_threshold_meeting_target_precision():
    probabilities = np.array([0.2, 0.6, 0.7, 0.8, 0.9])
    labels = np.array([1, 0, 1, 0, 1], bool)
    assert [
        precision_threshold(probabilities, labels, target) for target in (0.5, 0.6, 0.9)
    ] == [0.5, 0.7, 0.9]
    assert precision_threshold(probabilities, np.zeros(5, bool), 0.5) == np.inf


def test_trees_improve_recall_over_rules_on_unseen_examples(detector):
    words = random_words(Random(13), 500)
    counts = Counter()
    for seed in range(10**6, 10**6 + 400):
        text, true_spans = generate_example(words, Random(seed))
        detected_spans = detector.find(text)
        model_spans = {span[:3] for span in detected_spans if span[3] is not None}
        assert [
            span[:3] for span in detected_spans if span[3] is None
        ] == find_expected_matches(text)
        counts.update(
            true=len(true_spans), ruled=len({*find_rule_spans(text)} & {*true_spans})
        )
        counts.update(
            added=len(model_spans), rightly_added=len(model_spans & {*true_spans})
        )
    assert counts["ruled"] < 0.3 * counts["true"]
    assert counts["ruled"] + counts["rightly_added"] > 0.85 * counts["true"]
    assert counts["rightly_added"] > 0.95 * counts["added"]


def test_redaction_depends_on_format_and_context(spark, detector):
    hex_string = "9c4f1e07ab52d8366e0b7f41c29a5d83b1e6f072"
    expected = {
        "𝄞 write to ann@mail.example.com today": "𝄞 write to [EMAIL] today",
        "or ann [at] example [dot] com today": "or [EMAIL] today",
        "my phone: 6175550123 at home": "my phone: [PHONE] at home",
        "my order: 6175550123 is late": "my order: 6175550123 is late",
        f'set token = "{hex_string}" first': 'set token = "[SECRET]" first',
        f"see commit {hex_string} first": f"see commit {hex_string} first",
        "use +1 (617) 555-0123 192.0.2.144 now": "use [PHONE] [IP] now",
        "to 4111111111111111@example.com now": "to [EMAIL] now",
        "on 2024-03-15, under version 4.0.": "on 2024-03-15, under version 4.0.",
        "word " * 400_000 + "192.0.2.1": "word " * 400_000 + "[IP]",
        "": "",
        None: None,
    }
    docs = make_documents_df(spark, [(None, text) for text in expected] * 2)
    redacted = redact_documents(docs, detector)
    assert redacted.columns == docs.columns
    assert [row.text for row in redacted.collect()] == [*expected.values()] * 2
    assert "Exchange" not in get_physical_plan(redacted)


def test_job_counts_and_hashes_rule_spans(spark, tmp_path):
    rows = [(1, "é 192.0.2.1 or a@b.co or (617) 555-0123"), (2, None)]
    result = personal_data_spans(
        spark,
        write_sources(tmp_path, documents=make_arrow_table(DOCUMENTS_SCHEMA, rows)),
    )
    rule_spans = "email:15:21,ip:2:11"
    assert row_multiset(result) == Counter(
        [
            (
                1,
                1,
                1,
                0,
                0,
                hashlib.sha256(rule_spans.encode()).hexdigest(),
                f"{rule_spans},phone:25:39",
            ),
            (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
        ]
    )


def test_empty_corpus_is_supported_but_training_requires_examples(spark, detector):
    empty_docs = make_documents_df(spark, [])
    assert generate_synthetic_examples(empty_docs, examples=30).count() == 30
    assert redact_documents(empty_docs, detector).collect() == []
    with pytest.raises(ValueError, match="too few"):
        train_detector(generate_synthetic_examples(empty_docs, examples=0))


def test_reloaded_detector_finds_same_spans(spark, detector, tmp_path):
    detector.save(spark, str(tmp_path / "detector.json"))
    text = "mail ann [at] example [dot] com or call (555) 010-4477 about order 20240117 from 192.0.2.7"
    spans = Detector.load(spark, str(tmp_path / "detector.json")).find(text)
    assert spans == detector.find(text)
    assert any(probability for *_, probability in spans)
