from __future__ import annotations

import math
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tallyloom.llm.examples import sample_labelled_examples
from tallyloom.llm.jobs import quality_scores, toxicity_scores
from tallyloom.llm.quality_classifier import (
    FtrlConfig,
    HashingConfig,
    QualityModel,
    fit_quality,
)
from tests import brute_force as brute
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_labels,
    make_docs_from_texts,
    random_words,
)
from tests.support import assert_same_table, to_pandas

HASHING = HashingConfig(bits=8)
FTRL = FtrlConfig(alpha=0.5, beta=1.0, l1=0.05, l2=0.1)


def _extract_features(text: str) -> dict[int, float]:
    vector = HASHING.vectors(pa.array([text]))
    return {**dict(zip(vector.columns, vector.values)), HASHING.intercept: 1.0}


def _weight(z: float, n: float) -> float:
    if abs(z) <= FTRL.l1:
        return 0.0
    return -(z - math.copysign(FTRL.l1, z)) / (
        (FTRL.beta + math.sqrt(n)) / FTRL.alpha + FTRL.l2
    )


def _train_reference_ftrl(examples) -> tuple[dict, dict]:
    z, n = defaultdict(float), defaultdict(float)
    for example in examples:
        x = _extract_features(example.text)
        w = {i: _weight(z[i], n[i]) for i in x}
        error = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x))) - example.label
        for i in x:
            gradient = error * x[i]
            z[i] += (
                gradient
                - w[i] * (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / FTRL.alpha
            )
            n[i] += gradient**2
    return z, n


def test_model_matches_reference_ftrl_averaged_across_shards(spark, store):
    texts = [
        (" | " if doc_id % 3 else " ").join(random_words(doc_id, doc_id % 9, 20))
        for doc_id in range(40)
    ]
    docs = make_docs_from_texts(spark, texts)
    examples = sample_labelled_examples(
        docs, make_labels(spark, ((i, int(i % 3 == 0)) for i in range(40))), "label"
    )
    fit_quality(
        examples, hashing=HASHING, ftrl=FTRL, epochs=1, examples_per_shard=20
    ).save(store, "model")
    model = QualityModel.load(store, "model")

    shuffled_examples = (
        examples.withColumn("draw", expr("xxhash64(0, 0, example_id)"))
        .orderBy("draw")
        .collect()
    )
    (z0, n0), (z1, n1) = (
        _train_reference_ftrl(row for row in shuffled_examples if row.draw % 2 == shard)
        for shard in (0, 1)
    )
    weights = [
        _weight((z0[i] + z1[i]) / 2, (n0[i] + n1[i]) / 2)
        for i in range(HASHING.intercept + 1)
    ]
    np.testing.assert_allclose(model.weights, weights, atol=1e-7)
    log_odds = [
        sum(weights[i] * value for i, value in _extract_features(text).items())
        for text in texts
    ]
    assert [
        row.score for row in collect_sorted_by_id(model.score(docs))
    ] == pytest.approx([1 / (1 + math.exp(-x)) for x in log_odds])


def test_features_are_unigrams_and_bigrams_with_repeat_markers():
    vectors = HashingConfig().vectors(pa.array(["To be, TO BE", "", "la la la"]))
    assert vectors.counts.tolist() == [6, 0, 4]
    assert sorted(9 * vectors.values[:6] ** 2) == pytest.approx([1, 1, 1, 2, 2, 2])


def test_held_out_accuracy(spark, medium):
    scored = to_pandas(quality_scores(spark, medium))
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    test_df = scored.merge(pd.read_parquet(f"{medium}/labels.parquet")).query(
        "held_out"
    )
    assert (
        brute.auc(test_df.quality, test_df.score) > 0.99
        and (test_df.predicted == test_df.quality).mean() > 0.98
    )


@pytest.mark.parametrize(
    ("job", "n_folds", "fold"), [(quality_scores, 5, 0), (toxicity_scores, 3, 1)]
)
def test_held_out_labels_and_metadata_columns_do_not_affect_scores(
    spark, tiny, tmp_path, job, n_folds, fold
):
    docs, labels = (
        pd.read_parquet(f"{tiny}/{name}.parquet") for name in ("documents", "labels")
    )
    held_out_ids = [
        doc_id
        for doc_id in docs.doc_id
        if zlib.crc32(str(doc_id).encode()) % n_folds == fold
    ]
    labels.loc[labels.doc_id.isin(held_out_ids), ["quality", "toxic"]] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    docs.assign(lang="xx", source="elsewhere").to_parquet(
        tmp_path / "documents.parquet"
    )
    scored = job(spark, str(tmp_path))
    assert_same_table(scored, job(spark, tiny))
    assert [
        row.doc_id for row in collect_sorted_by_id(scored.where("held_out"))
    ] == sorted(held_out_ids)
