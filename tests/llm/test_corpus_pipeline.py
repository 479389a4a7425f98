"""End-to-end tests that the packed output reflects every pipeline stage and that empty input is handled."""

import zlib
from functools import partial

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, write_documents, generate_text
from wattmill.llm import queries
from wattmill.llm.vocabularies import resolve_vocabulary_path
from wattmill.session import run_concurrently


def test_packs_only_cleaned_deduplicated_and_redacted_documents(
    spark, documents, tmp_path
):
    clean_texts = {n: generate_text(200, n).replace("\n", " ") for n in range(8)}
    rows = [
        *EDGE_CASE_ROWS,
        *((n, f"Accept all cookies\n{text}") for n, text in clean_texts.items()),
        (0, f"Accept all cookies\n{clean_texts[0]}"),
        (10, clean_texts[1]),
        (11, f"{clean_texts[2]} and a few more words"),
        (12, "buy now " * 100),
        # Dummy password, not a real credential.
        (13, f"{generate_text(80, 13)} password=not-a-real-one"),
    ]
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path("word_bpe_49k.json")))
    retained = clean_texts | {13: f"{generate_text(80, 13)} [REDACTED]"}
    expected = [
        (n, zlib.crc32(np.array([*tokenizer.encode(text).ids, 0], "<u4")))
        for n, text in retained.items()
    ]
    packed_df = corpus_pipeline.run(spark, write_documents(documents(rows), tmp_path))
    assert_same_rows(packed_df.select("doc_id", "ids_crc32"), expected)


def test_empty_input_returns_empty_results(spark, documents, tmp_path):
    location = write_documents(documents([]), tmp_path)
    reports = (
        queries.bpe_round_trip,
        queries.personal_data,
        queries.licenses,
        queries.language_model_scores,
    )
    jobs = [partial(report, spark, location) for report in reports]
    jobs += [
        partial(stage, spark, documents([]), location)
        for _, stage in corpus_pipeline.STAGES
    ]
    assert run_concurrently(
        spark, [lambda job=job: job().collect() for job in jobs]
    ) == [[]] * len(jobs)
