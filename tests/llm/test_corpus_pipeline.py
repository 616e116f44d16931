from collections import Counter
from random import Random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from milepost.llm.__main__ import main
from milepost.llm.jobs import load_word_vocabulary
from milepost.sources.workspace import stage
from tests.builders import make_arrow_table, write_sources
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    apply_random_edits,
    random_words,
)

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(25)
    high_quality = [
        (doc_id, " ".join(random_words(rng, 120)), "ab"[doc_id % 2])
        for doc_id in range(60)
    ]
    low_quality = [
        (doc_id, f"{random_words(rng, 1)[0]} " * 80, "a") for doc_id in range(60, 80)
    ]
    duplicates = [
        (80, high_quality[0][1], "b"),
        (81, " ".join(apply_random_edits(rng, high_quality[1][1].split(), 1)), "a"),
        high_quality[2],
    ]
    # The email address is synthetic.
    pii_row = (82, " ".join([*random_words(rng, 40_000), "ann@example.com"]), "0")
    edge_cases = [
        (None, " ".join(random_words(rng, 50)), None),
        (83, None, "a"),
        (84, "", None),
    ]
    source_dir = write_sources(
        tmp_path,
        labels=make_arrow_table(
            LABELS_SCHEMA, [(doc_id, int(doc_id < 60)) for doc_id in range(10, 75)]
        ),
    )

    docs_df = make_documents_df(
        spark, [*high_quality, *low_quality, *duplicates, pii_row, *edge_cases]
    )
    results = {}
    input_dtypes = docs_df.dtypes
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage(apply_stage(spark, docs_df, source_dir))
        results[name] = docs_df.collect()
    ids_by_stage = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }

    assert ids_by_stage["quality"] == Counter([*range(60), 2, 80, 81, 82, None, 83, 84])
    assert (
        ids_by_stage["near_duplicates"]
        == ids_by_stage["personal_data"]
        == ids_by_stage["quality"] - Counter([2, 80, 81])
    )
    [redacted] = (row for row in results["personal_data"] if row.doc_id == 82)
    assert redacted.text == pii_row[1].replace("ann@example.com", "[EMAIL]")
    assert redacted.n_chars == len(redacted.text)
    assert ids_by_stage["mixing"] == Counter([*range(60), None] * 2 + [82])

    tokenizer = Tokenizer.from_str(load_word_vocabulary().definition)
    encodings = tokenizer.encode_batch(
        [row.text for row in results["mixing"]], add_special_tokens=False
    )
    packed_ids = np.frombuffer(
        b"".join(piece.ids for piece in results["packing"]), "<u4"
    )
    assert Counter(packed_ids.tolist()) == Counter(
        token for encoding in encodings for token in [*encoding.ids, 1]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        documents=make_arrow_table(DOCUMENTS_SCHEMA, []),
        labels=make_arrow_table(LABELS_SCHEMA, []),
    )
    assert corpus_pipeline.run(spark, source_dir).collect() == []


def test_cli_writes_job_output(spark, tmp_path):
    source_dir = write_sources(
        tmp_path, documents=make_arrow_table(DOCUMENTS_SCHEMA, [(1, "one"), (2, None)])
    )
    main(
        ["packed_sequences", "--source", source_dir, "--output", str(tmp_path / "out")]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2
