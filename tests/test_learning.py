"""Model tests: labels against a brute-force reference, held-out ROC AUC and label leakage."""

import json
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col

from brandweave.learning.cross_fitting import cross_fit
from brandweave.learning.rejection_risk import learned_rejection_risk
from brandweave.learning.same_brand import learned_same_brand
from brandweave.learning.standard_name import learned_standard_name
from tests import brute_force
from tests.support import bag, records


def standards(data):
    return brute_force.standard_names(records(data, "brand_master"))


def unordered_pairs(pairs):
    return {
        tuple(sorted(pair)) for pair in pairs if None not in pair and pair[0] != pair[1]
    }


def brand_link_labels(data):
    standard_names = standards(data)
    matches = records(data, "staged_matches")
    edges = unordered_pairs(
        tuple(map(brute_force.unquoted, (row.brand_a, row.brand_b))) for row in matches
    )
    return [
        (
            a,
            b,
            (
                int(standard_names[a] == standard_names[b])
                if {a, b} <= standard_names.keys()
                else None
            ),
        )
        for a, b in edges
    ]


def rejection_labels(data):
    matched, rejected = (
        unordered_pairs(
            (row.sku_uuid_a, row.sku_uuid_b) for row in records(data, table)
        )
        for table in ("match_snapshots", "match_rejections")
    )
    return [(*pair, int(pair in rejected)) for pair in matched]


def standard_name_labels(data):
    standard_names = standards(data)
    cluster_ids = brute_force.min_cluster_ids(data)
    return [
        (
            name,
            cluster_id,
            int(standard_names[name] == name) if name in standard_names else None,
        )
        for name, cluster_id in cluster_ids.items()
    ]


def area_under_roc(predictions_df):
    scored = (
        predictions_df.toDF("first", "second", "label", "score")
        .dropna()
        .toArrow()
        .to_pandas()
    )
    positives = (scored.label == 1).sum()
    negatives = (scored.label == 0).sum()
    return (
        scored.score.rank()[scored.label == 1].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


@pytest.mark.parametrize(
    "job, labels",
    [
        (learned_same_brand, brand_link_labels),
        (learned_rejection_risk, rejection_labels),
        (learned_standard_name, standard_name_labels),
    ],
)
def test_every_example_is_labelled_and_scored(spark, on_all_tables, job, labels):
    @on_all_tables
    def check(data, _):
        scored = job(spark, data).collect()
        assert bag(row[:3] for row in scored) == bag(labels(data))
        assert all(0 <= row[3] <= 1 for row in scored)


@pytest.mark.parametrize(
    "job", [learned_same_brand, learned_rejection_risk, learned_standard_name]
)
def test_held_out_auc_meets_threshold_and_matches_report_and_saved_model(
    spark, large_sample, tmp_path, job
):
    held_out_auc = area_under_roc(job(spark, large_sample, output_dir=str(tmp_path)))
    report = json.loads(Path(tmp_path, "quality.json").read_text())
    assert held_out_auc > 0.8 and report["held_out_area_under_roc"] == pytest.approx(
        held_out_auc, abs=0.005
    )
    assert area_under_roc(
        job(spark, large_sample, model_dir=str(tmp_path))
    ) == pytest.approx(held_out_auc, abs=0.02)


def test_cross_fit_does_not_leak_labels_within_group(spark, tmp_path):
    def compute_scores(group_zero_label):
        examples_df = spark.range(300).selectExpr(
            "id",
            "id % 10 AS part",
            f"if(id % 10 = 0, {group_zero_label}, int(id > 150)) AS label",
        )
        scored_df = cross_fit(
            examples_df, {"id": col("id")}, ["id", "part"], ["part"], str(tmp_path)
        )
        return pd.Series(
            {(row.part, row.id): row.probability for row in scored_df.collect()}
        )

    difference = (compute_scores(0) - compute_scores(1)).abs()
    assert difference[0].max() < 1e-9 and difference.max() > 0.05
