import re
import textwrap
from itertools import islice

from tallyhouse.llm import licenses
from tallyhouse.llm.license_texts import PASSAGES
from tallyhouse.llm.licenses import (
    UNKNOWN,
    license_scan,
    generate_notice_examples,
    scan_licenses,
)
from tests.llm.support import documents, prose
from tests.support import get_executed_plan, collect_sorted_rows, run_sql

# Synthetic paragraphs, worded differently from the training examples.
LICENSE_FAMILY_BY_TEXT = {
    "Feel free to reuse these scripts, as they come with an MIT licence.": "mit",
    "# SPDX-License-Identifier: Apache-2.0": "apache",
    "Use of this source code is governed by a BSD-style license.": "bsd",
    "Our engine falls under the GNU Affero General Public License v3 or later.": "agpl",
    "Covered by the GNU Lesser General Public License.": "lgpl",
    "Covered by the GNU General Public License.": "gpl",
    "Photo: Jo Example, CC BY-SA 4.0": "cc-by-sa",
    "Photo: Jo Example, CC BY 2.0": "cc-by",
    "Shared as Creative Commons Attribution-NonCommercial 3.0 Unported": "cc-by-nc",
    "© 2026 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "Licensed under the Example Community License, version 1.": None,
    "Ich fahre mit dem Rad.": None,
    "Apache helicopters flew over the reserved seats.": None,
    "You need a fishing license here.": None,
}


def test_classifies_unseen_wording(spark):
    results = sorted(
        scan_licenses(documents(spark, enumerate(LICENSE_FAMILY_BY_TEXT))).collect()
    )
    assert (
        dict(
            zip(
                LICENSE_FAMILY_BY_TEXT,
                (min(row.families, default=None) for row in results),
            )
        )
        == LICENSE_FAMILY_BY_TEXT
    )


def test_notice_wrapped_in_comment_is_treated_as_one_paragraph(spark):
    families = ["mit", "bsd", "isc", "gpl", "lgpl", "agpl"]
    comments = (
        textwrap.wrap(PASSAGES[name][0], 55, subsequent_indent=" * ")
        for name in families
    )
    texts = [
        "\r\n".join(["Example", *lines]) + ".\r\nAll rights reserved."
        for lines in comments
    ]
    results = sorted(scan_licenses(documents(spark, enumerate(texts))).collect())
    for row, family in zip(results, families, strict=True):
        confirmed = [
            (finding.paragraph, finding.family)
            for finding in row.findings
            if finding.confirmed
        ]
        assert confirmed == [(1, family), (2, "proprietary")]


def test_held_out_accuracy_and_calibration(spark):
    paragraphs, labels = zip(*islice(generate_notice_examples(seed=1), 300, 1300))
    results = sorted(scan_licenses(documents(spark, enumerate(paragraphs))).collect())
    predictions = [
        row.findings[0].family if row.findings else UNKNOWN for row in results
    ]
    assert sum(map(str.__eq__, predictions, labels)) > 970

    labeled_findings = [
        (finding, label)
        for row, label in zip(results, labels)
        for finding in row.findings
    ]
    assert (
        sum(
            finding.family != label
            for finding, label in labeled_findings
            if finding.confirmed
        )
        < 5
    )
    expected_correct = sum(finding.probability for finding, _ in labeled_findings)
    assert abs(
        expected_correct
        - sum(finding.family == label for finding, label in labeled_findings)
    ) < 0.02 * len(labeled_findings)


def test_prediction_without_matching_template_is_not_confirmed(spark):
    examples = [("granted by the house rules", "house"), ("plain talk", UNKNOWN)] * 20
    model = licenses.train_model(examples, {"house": ["house rules apply here"]})
    docs_df = documents(
        spark, [(1, "granted by the house"), (2, "granted: house rules apply here")]
    )
    unconfirmed, confirmed = sorted(scan_licenses(docs_df, model).collect())
    assert (unconfirmed.families, unconfirmed.findings[0].family) == ([], "house")
    assert (confirmed.families, confirmed.findings[0].similarity) == (["house"], 1.0)


def test_handles_nulls_duplicates_long_texts_and_empty_input(spark):
    notice = "Released under the MIT License."
    long_text = f"All rights reserved.\n\n{prose(1, 200_000)} {notice}"
    rows = [
        (1, None),
        (2, ""),
        (3, notice),
        (3, notice),
        (3, "x"),
        (None, notice),
        (4, long_text),
    ]
    result_df = scan_licenses(documents(spark, rows))
    assert collect_sorted_rows(
        result_df.select("doc_id", "families", "findings.paragraph")
    ) == collect_sorted_rows(
        [(1, [], []), (2, [], []), (3, [], []), (4, ["mit", "proprietary"], [0, 2])]
        + [(doc_id, ["mit"], [0]) for doc_id in (3, 3, None)]
    )
    assert (
        result_df.where("families = array('mit')").select("findings").distinct().count()
        == 1
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_query_scans_sample_data_without_python_udfs(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    keyword_by_family = {
        "apache": "Apache License",
        "cc-by-nc": "CC BY-NC",
        "gpl": "General Public",
        "mit": "MIT License",
        "proprietary": "rights reserved",
    }
    docs = collect_sorted_rows(run_sql(data_dir, "SELECT doc_id, text FROM documents"))
    result_df = license_scan(spark, data_dir).select("doc_id", "families")
    assert dict(result_df.collect()) == {
        doc_id: [
            family for family, keyword in keyword_by_family.items() if keyword in text
        ]
        for doc_id, text in docs
    }
    assert not re.search("Python|Pandas|Arrow|RDD", get_executed_plan(result_df))
