import math
import re
from collections import Counter
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from ebbcast.llm.corpus import read_corpus
from ebbcast.llm.license_texts import RIGHTS_RESERVED_PHRASES
from ebbcast.llm.licenses import FAMILIES, TEMPLATES, LicenseModel, calibrate
from ebbcast.sources.tables import create_small_dataframe
from tests.llm.samples import (
    create_edge_case_documents,
    index_by_id,
    generate_text,
    create_texts_df,
)

# Synthetic statements whose wording is not in the classifier's training data.
UNSEEN_LICENSE_TEXTS = {
    "You can redistribute this tool under the GNU General Public License (version 2 or newer).": "GPL",
    "The library is covered by the GNU Lesser General Public License.": "LGPL",
    "Our server code: GNU Affero General Public License, see COPYING": "AGPL",
    "This project uses the MIT license, see the LICENSE file.": "MIT",
    "# PERMISSION IS HEREBY GRANTED, FREE OF CHARGE, TO ANY PERSON OBTAINING A COPY OF": "MIT",
    "Contributions are accepted under Apache License 2.0 only.": "Apache",
    " * Redistribution and use in source and binary forms, with or without modification,": "BSD",
    "Photo by a friend, CC BY-SA 4.0, via the wiki": "CC-BY-SA",
    "Figures may be shared as CC BY 4.0 with credit.": "CC-BY",
    "Dataset terms: Creative Commons Attribution-NonCommercial 4.0 International": "CC-BY-NC",
    "Subject to the Mozilla Public License.": "MPL",
    "© 2020 Beispiel GmbH. Alle Rechte vorbehalten.": "proprietary",
    "Copyright 1999 Example Inc. All Rights Reserved.": "proprietary",
    "He studied at MIT and holds a pilot license.": "unknown",
    "Apache helicopters flew over the public square.": "unknown",
    "The table was reserved for all of us.": "unknown",
    "Licensed under the Frobnitz Community License.": "unknown",
    "Essays here carry a Creative Commons Attribution-Non-Commercial-Share Alike 4.0 License.": "CC-BY-NC",
    "Maps: https://creativecommons.org/licenses/by-nd/2.5/": "CC-BY-ND",
    "// It comes to you under the GNU General\n// Public License, version 3.": "GPL",
    "Our manual falls under the GNU Free Documentation Licence.": "GFDL",
    "(c) Example Inc., all rights reserved; shipped with a BSD-style licence.": "BSD",
}

# License texts shipped with Debian-based systems. The file name prefix identifies the family.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_FAMILIES = {"CC0": "public-domain"}


def reference_license_scan(text, model):
    """Compute a text's license family and findings from the model weights."""
    paragraphs = [[]]
    for line in re.sub(r"\n[\W_]*?\n", "\n\0\n", text or "").split("\n"):
        if line == "\0" and not paragraphs[-1]:
            continue
        paragraphs[-1].append(line)
        if re.search(r"""\0|[.!?]["') \r]{0,3}$""", line):
            paragraphs.append([])

    def extract_ngrams(passage):
        words = re.findall(r"[^\W_]+", passage.lower().replace("licence", "license"))
        return set(words), set(map(" ".join, pairwise(words)))

    findings, evidence = [], Counter()
    for paragraph_index, lines in enumerate(paragraphs):
        terms = set.union(*extract_ngrams(" ".join(lines)))
        odds = np.exp(
            np.sum(
                [
                    model.intercepts,
                    *(model.weights[term] for term in terms & model.weights.keys()),
                ],
                0,
            )
        )
        family, probability = FAMILIES[odds.argmax()], odds.max() / odds.sum()
        if family != "unknown":
            template_ngrams = {
                template: extract_ngrams(template)[1] or extract_ngrams(template)[0]
                for template in TEMPLATES[family]
            }
            coverage = {
                template: len(ngrams & terms) / len(ngrams)
                for template, ngrams in template_ngrams.items()
            }
            weights = [
                len(template_ngrams[template] & terms)
                * (template not in RIGHTS_RESERVED_PHRASES)
                for template in coverage
                if coverage[template] >= 0.75
            ]
            findings.append(
                (
                    paragraph_index,
                    family,
                    probability,
                    max(coverage.values()),
                    bool(weights),
                )
            )
            if weights:
                evidence[family] += probability * max(weights)
    return max(evidence, key=evidence.get, default="unknown"), findings


@pytest.fixture(scope="module")
def model(spark, tables):
    return LicenseModel.fit(read_corpus(spark, tables))


def detect_licenses(spark, model, texts):
    results = index_by_id(model.scan(create_texts_df(spark, list(texts))))
    return [results[doc_id].license for doc_id in range(len(results))]


def test_detects_family_and_paragraph_of_unseen_notices(spark, model):
    texts = [
        f"{generate_text(doc_id, 30)}.\n{generate_text(0, 5)} {notice}\n\n{generate_text(1, 30)}"
        for doc_id, notice in enumerate(UNSEEN_LICENSE_TEXTS)
    ]
    results = index_by_id(model.scan(create_texts_df(spark, texts)))
    assert {
        notice: results[doc_id].license
        for doc_id, notice in enumerate(UNSEEN_LICENSE_TEXTS)
    } == UNSEEN_LICENSE_TEXTS
    findings = [finding for row in results.values() for finding in row.findings]
    assert all(
        finding.paragraph == 1 and 0 < finding.probability <= 1 for finding in findings
    )


def test_model_is_accurate_and_calibrated_on_held_out_data(model):
    assert model.held_out.accuracy > 0.9
    assert model.held_out.confidence == pytest.approx(model.held_out.accuracy, abs=0.03)


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="the system ships no licence texts"
)
def test_classifies_full_license_texts_despite_mentions_of_other_licenses(spark, model):
    files = sorted(SYSTEM_LICENSES_DIR.iterdir())
    actual = dict(
        zip(
            (file.name for file in files),
            detect_licenses(spark, model, (file.read_text() for file in files)),
        )
    )
    assert actual == {
        name: SYSTEM_LICENSE_FAMILIES.get(name.split("-")[0], name.split("-")[0])
        for name in actual
    }


def test_aggregates_evidence_and_prefers_license_grant_to_rights_reserved(spark, model):
    # The notices are synthetic test data.
    granted = (
        "Copyright 2020 Example Inc. All rights reserved.\n" * 5
        + "Licensed under the MIT License."
    )
    bundled = (
        "One file is under the Mozilla Public License.\n"
        + "Released under the MIT License.\n" * 5
    )
    assert detect_licenses(spark, model, [granted, bundled]) == ["MIT", "MIT"]


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    (row,) = model.scan(create_texts_df(spark, ["Mozilla and its MPL"])).collect()
    assert row.license == "unknown" and [
        (finding.family, finding.confirmed) for finding in row.findings
    ] == [("MPL", False)]


def test_breaks_ties_by_family_order(spark, model):
    def make_weights(*favored_families):
        return [1000.0 * (family in favored_families) for family in FAMILIES]

    weights = {
        "mit": make_weights("MIT", "ISC"),
        "apache": make_weights("Apache", "ISC"),
    }
    tied_model = replace(model, weights=weights, intercepts=make_weights())
    texts = ["no known term", "MIT License", "Apache License.\nMIT License."]
    assert detect_licenses(spark, tied_model, texts) == ["unknown", "MIT", "MIT"]


def test_classifies_notice_present_in_every_training_document(spark):
    # The footer is synthetic test data.
    footer = "This work is licensed under a Creative Commons Attribution 2.5 Generic License."
    texts = [f"{generate_text(seed, 5)} {footer}" for seed in range(300)]
    assert set(
        detect_licenses(spark, LicenseModel.fit(create_texts_df(spark, texts)), texts)
    ) == {"CC-BY"}


def test_calibration_corrects_overconfidence_and_bias_against_unknown(spark):
    # The true log odds of the license are raw / 2 - 1.
    probabilities = {raw: 1 / (1 + math.exp(1 - raw / 2)) for raw in (-4, 0, 2, 6)}
    rows = [
        (int(i < 200 * probability), [0, raw])
        for raw, probability in probabilities.items()
        for i in range(200)
    ]
    assert calibrate(
        create_small_dataframe(spark, rows, "label int, raw array<double>")
    )[:2] == (0.5, 1.0)


def test_scan_matches_reference_implementation(spark, tables, model):
    texts = [row.text for row in read_corpus(spark, tables).collect()] + [
        *UNSEEN_LICENSE_TEXTS,
        "\n".join(UNSEEN_LICENSE_TEXTS),
        None,
    ]
    scan_df = model.scan(create_texts_df(spark, texts))
    for doc_id, row in index_by_id(scan_df).items():
        family, findings = reference_license_scan(texts[doc_id], model)
        assert row.license == family and [
            finding[:5] for finding in row.findings
        ] == list(map(pytest.approx, findings))
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop",
        scan_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_detects_declared_licenses_in_sample_corpus(spark, tables, model):
    family_by_keyword = {
        "MIT License": "MIT",
        "Apache": "Apache",
        "GNU": "GPL",
        "BY-NC": "CC-BY-NC",
        "All rights": "proprietary",
    }
    documents = read_corpus(spark, tables)
    rows = model.scan(documents).join(documents, "doc_id").collect()
    assert any(row.license != "unknown" for row in rows)
    for row in rows:
        assert row.license == next(
            (
                family
                for keyword, family in family_by_keyword.items()
                if keyword in row.text
            ),
            "unknown",
        )


def test_handles_edge_cases_and_empty_input(spark):
    documents = create_edge_case_documents(spark)
    model = LicenseModel.fit(documents.limit(0))
    trailing_notice_df = create_texts_df(
        spark, {9: generate_text(9, 60_000) + " Released under the MIT License."}
    )
    results = index_by_id(
        model.scan(
            documents.unionByName(
                trailing_notice_df.unionAll(trailing_notice_df),
                allowMissingColumns=True,
            )
        )
    )
    assert {doc_id: row.license for doc_id, row in results.items()} == {
        **dict.fromkeys(range(1, 7), "unknown"),
        9: "MIT",
    }
    assert len(results[9].findings) == 1 and model.scan(documents.limit(0)).count() == 0
