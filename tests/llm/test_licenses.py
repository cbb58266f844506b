"""Test the license classifier on wording not seen in training. All notices are synthetic test data."""

import pytest

from newsloom.llm import licenses
from tests.helpers import records
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LICENSE_STATEMENTS = [
    (
        "MIT",
        "Our toolkit is open source and offered to everyone under the MIT licence.",
    ),
    (
        "MIT",
        "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software",
    ),
    (
        "MIT",
        "Copyright 2020 Nobody. All rights reserved. See the MIT License for details.",
    ),
    (
        "Apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use it otherwise.',
    ),
    ("BSD", "The code comes with a BSD 3-Clause License, see the top folder."),
    ("ISC", "The package uses the ISC license."),
    ("GPL", "This plugin is covered by the GNU General Public License v3 or later."),
    (
        "LGPL",
        "The library is provided under the GNU Lesser General Public License, version 2.1.",
    ),
    ("AGPL", "SERVER CODE: GNU AFFERO GENERAL PUBLIC LICENSE"),
    ("MPL", "// SPDX-License-Identifier: MPL-2.0"),
    ("CC-BY", "Photo by Nobody, shared under CC BY 4.0."),
    (
        "CC-BY-SA",
        "Text is available under the Creative Commons Attribution-ShareAlike License; more terms may apply.",
    ),
    ("CC-BY-ND", "Reprint it freely (CC BY-ND 4.0)."),
    ("CC-BY-NC", "Figures are shared under CC BY-NC-SA 3.0 for teaching."),
    (
        "public-domain",
        "To the extent possible under law, this work is dedicated to the public domain.",
    ),
    ("proprietary", "© 1999 Nobody Ltd. ALL RIGHTS RESERVED"),
    ("unknown", "He lost his driving license and the general public cheered."),
    ("unknown", "Researchers at MIT released a study of Apache helicopters."),
    ("unknown", "Released under the Frobnitz License, version 7."),
    ("unknown", "We reserved all the tables and talked about human rights."),
]


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        f"{generate_text(i, 50)}\n{statement}\nThen {generate_text(-i, 50)}"
        for i, (_, statement) in enumerate(LICENSE_STATEMENTS)
    ]
    return documents(spark, list(enumerate(texts, 100)))


@pytest.fixture(scope="module")
def model(corpus):
    return licenses.train(corpus)


def test_classifies_unseen_notices_and_labels_hard_negatives_unknown(corpus, model):
    predictions = records(licenses.document_licenses(corpus, model).orderBy("doc_id"))
    assert [row["license"] for row in predictions] == [
        family for family, _ in LICENSE_STATEMENTS
    ]


def test_model_is_sparse_and_intercepts_favor_unknown(model):
    weights = [
        weight
        for feature_weights in model.weights.values()
        for weight in feature_weights
    ]
    assert weights.count(0) > len(weights) / 2
    assert (
        model.families[0] == "unknown"
        and model.intercepts[0] > max(model.intercepts[1:]) + 3
    )


def test_handles_edge_case_rows_and_multiple_licenses_per_document(spark, model):
    input_rows = [
        *edge_case_rows(),
        (5, "Released under the MIT License."),
        (5, generate_text(1, 20_000) + "\nAll rights reserved."),
    ]
    df = with_conflicting_columns(
        documents(spark, input_rows), "family", "paragraph", "grams", "license"
    )
    families_by_doc = {
        row["doc_id"]: row["families"]
        for row in records(licenses.document_licenses(df, model))
    }
    assert families_by_doc == {
        **{doc_id: [] for doc_id, _ in input_rows},
        5: ["MIT", "proprietary"],
    }


def test_prediction_is_unconfirmed_without_template_match(spark, model):
    (prediction,) = records(
        licenses.detect_licenses(
            documents(
                spark, [(1, "First.\nPermission is hereby granted, free of charge")]
            ),
            model,
        )
    )
    assert (
        prediction["paragraph_no"],
        prediction["family"],
        prediction["confirmed"],
    ) == (1, "MIT", False)
    assert prediction["probability"] > prediction["unknown_probability"] > 0


def test_detection_plan_has_no_python_udf_or_shuffle(spark, data_root, model, capsys):
    licenses.detect_licenses(
        spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")), model
    ).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and not any(
        node in plan for node in ("Python", "Arrow", "Exchange", "ExistingRDD")
    )
